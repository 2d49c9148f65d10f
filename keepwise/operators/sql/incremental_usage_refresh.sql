WITH received AS MATERIALIZED (
    SELECT DISTINCT message_id, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS load_date, value FROM usage_messages
),
objects AS MATERIALIZED (SELECT * FROM received WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
loaded AS (
    SELECT load_date, value ->> '$.customer_id' AS customer_id,
           CAST(try_strptime(value ->> '$.event_ts', '%Y-%m-%d %H:%M:%S') AS DATE) AS usage_date
    FROM objects
    WHERE (value ->> '$.customer_id') IS NOT NULL AND try_strptime(value ->> '$.event_ts', '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
loads AS (
    SELECT load_date, count(*) AS events_loaded, count(*) FILTER (usage_date < load_date) AS late_events,
           count(DISTINCT usage_date) AS days_touched, count(DISTINCT (customer_id, usage_date)) AS customer_days_touched
    FROM loaded GROUP BY load_date
)
SELECT r.load_date, r.messages, coalesce(events_loaded, 0) AS events_loaded, coalesce(late_events, 0) AS late_events,
       coalesce(days_touched, 0) AS days_touched, coalesce(customer_days_touched, 0) AS customer_days_touched
FROM (SELECT load_date, count(*) AS messages FROM received GROUP BY load_date) r LEFT JOIN loads USING (load_date)
