WITH daily AS (
    SELECT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, count(*) AS n
    FROM usage_events
    WHERE customer_id IS NOT NULL AND CAST(event_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-30' - 179 AND DATE '2024-06-30'
    GROUP BY 1, 2
),
spine AS (
    SELECT customer_id, first, CAST(unnest(generate_series(first, DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT customer_id, min(usage_date) AS first FROM daily GROUP BY customer_id)
),
series AS (
    SELECT s.customer_id, s.d, s.d - s.first AS days_before, DATE '2024-07-01' - s.first AS days,
           CAST(coalesce(sum(n) OVER (PARTITION BY s.customer_id ORDER BY s.d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS before,
           CAST(sum(n) OVER (PARTITION BY s.customer_id) AS BIGINT) AS total
    FROM spine s LEFT JOIN daily u ON u.customer_id = s.customer_id AND u.usage_date = s.d
),
best AS (
    SELECT * FROM series WHERE days_before >= 14 AND days - days_before >= 14
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY before * days - days_before * total DESC, d) = 1
)
SELECT customer_id, d AS decline_date, before / days_before AS mean_before, (total - before) / (days - days_before) AS mean_after
FROM best WHERE 10 * (total - before) * days_before < 7 * before * (days - days_before)
