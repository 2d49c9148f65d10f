WITH rows AS (
    SELECT DISTINCT snapshot_date, customer_id, monthly_mrr, churned_30d AS canceled FROM batch_predictions
),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number FROM (SELECT DISTINCT snapshot_date FROM rows)),
changes AS (
    SELECT *, lag(number) OVER c AS before, lag(monthly_mrr) OVER c AS mrr_before, lag(canceled) OVER c AS canceled_before
    FROM rows JOIN dates USING (snapshot_date) WINDOW c AS (PARTITION BY customer_id ORDER BY number)
),
runs AS (
    SELECT *, sum(CASE WHEN before = number - 1 AND mrr_before IS NOT DISTINCT FROM monthly_mrr
                        AND canceled_before IS NOT DISTINCT FROM canceled THEN 0 ELSE 1 END)
                  OVER (PARTITION BY customer_id ORDER BY number) AS run
    FROM changes
)
SELECT customer_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       any_value(monthly_mrr) AS monthly_mrr, any_value(canceled) AS canceled
FROM runs GROUP BY customer_id, run
