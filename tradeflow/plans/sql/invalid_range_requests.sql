SELECT request_id, endpoint,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_bound' ELSE 'reversed' END AS reason
FROM range_requests
WHERE start_date IS NULL OR end_date IS NULL OR start_date > end_date
