SELECT endpoint, start_date, end_date, count(*) AS requests, min(requested_at) AS first_requested_at
FROM range_requests GROUP BY ALL
