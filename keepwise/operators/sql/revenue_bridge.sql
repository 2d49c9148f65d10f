WITH payments AS (
    SELECT DISTINCT invoice_id, customer_id, invoice_date, amount FROM invoices
    WHERE invoice_date <= DATE '2024-06-30' AND lower(trim(status, E' \t\n\r')) = 'paid' AND amount > 0
),
monthly AS (
    SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(round(100 * sum(amount)) AS BIGINT) AS cents
    FROM payments GROUP BY 1, 2
),
months AS (
    SELECT CAST(unnest(generate_series((SELECT min(month) FROM monthly), DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
pairs AS (
    SELECT m.month, c.customer_id, coalesce(now.cents, 0) AS now, coalesce(before.cents, 0) AS before, c.first
    FROM months m CROSS JOIN (SELECT customer_id, min(month) AS first FROM monthly GROUP BY 1) c
    LEFT JOIN monthly now ON now.customer_id = c.customer_id AND now.month = m.month
    LEFT JOIN monthly before ON before.customer_id = c.customer_id AND before.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT month, sum(before) / 100 AS opening_revenue,
       coalesce(sum(now) FILTER (month = first), 0) / 100 AS new_revenue,
       coalesce(sum(now) FILTER (month > first AND before = 0), 0) / 100 AS returning_revenue,
       coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) / 100 AS expansion,
       coalesce(sum(before - now) FILTER (now > 0 AND now < before), 0) / 100 AS contraction,
       coalesce(sum(before) FILTER (now = 0), 0) / 100 AS lost_revenue,
       sum(now) / 100 AS closing_revenue
FROM pairs GROUP BY month
