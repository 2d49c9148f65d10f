WITH objects AS (
  SELECT value
  FROM usage_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
decoded AS (
  SELECT
    json_extract_string(value, '$.customer_id') AS customer_id,
    json_extract_string(value, '$.event_ts') AS ts_text
  FROM objects
)
SELECT customer_id, CAST(strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS DATE) AS usage_date,
  CAST(count(*) AS BIGINT) AS usage_events
FROM decoded
WHERE customer_id IS NOT NULL
  AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
