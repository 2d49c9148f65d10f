WITH {staged_subscribers}
SELECT * FROM clean
