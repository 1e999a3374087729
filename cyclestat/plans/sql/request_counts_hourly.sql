-- Requests per UTC hour of arrival, and those naming a month as plain text '1' to '12'.
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS requests,
       count(*) FILTER (WHERE month_num IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12')) AS valid
FROM month_requests
GROUP BY 1
