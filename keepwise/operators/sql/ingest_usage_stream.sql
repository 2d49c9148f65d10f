WITH objects AS (
  SELECT value
  FROM usage_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT
  json_extract_string(value, '$.event_id') AS event_id,
  json_extract_string(value, '$.customer_id') AS customer_id,
  CASE WHEN regexp_full_match(json_extract_string(value, '$.event_ts'),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(json_extract_string(value, '$.event_ts'), '%Y-%m-%d %H:%M:%S') END AS event_ts,
  json_extract_string(value, '$.event_type') AS event_type
FROM objects
