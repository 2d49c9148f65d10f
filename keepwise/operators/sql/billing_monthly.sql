SELECT
  customer_id,
  CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
  sum(amount) AS billed_amount,
  CAST(count(*) FILTER (WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'failed') AS BIGINT)
    AS failed_invoices
FROM invoices
WHERE invoice_date <= DATE '2024-06-30'
GROUP BY 1, 2
