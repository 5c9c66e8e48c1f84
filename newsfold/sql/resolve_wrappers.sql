WITH f AS ({first_resolved_attempt}),
l AS (SELECT request_id, min(logged_at) AS first_logged FROM redirect_hops GROUP BY request_id),
j AS (SELECT f.*, l.first_logged FROM f JOIN l USING (request_id))
SELECT run_date, wrapper_url, request_id, resolved_url, status,
       count(*) OVER (PARTITION BY run_date, wrapper_url) AS n_requests
FROM j
QUALIFY row_number() OVER (PARTITION BY run_date, wrapper_url ORDER BY first_logged, request_id) = 1
