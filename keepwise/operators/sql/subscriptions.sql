WITH {staged_subscribers}
SELECT * FROM subs
