-- Per distinct typed month text: requests, the view key it reaches, first and last arrival.
WITH lines AS ({monthly_view}),
per_text AS (
    SELECT month_num, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM month_requests GROUP BY month_num
)
SELECT p.month_num, p.requests, l.key AS matched_key, p.first_seen, p.last_seen
FROM per_text AS p LEFT JOIN lines AS l ON p.month_num = CAST(l.key AS VARCHAR)
