WITH {staged_subscribers}
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_rows
FROM clean
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
