WITH h AS (SELECT DISTINCT * FROM redirect_hops),
ends AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY hop_no DESC, hop_id DESC) = 1
),
r AS (
    SELECT request_id, attempt, run_date, wrapper_url,
           CASE
             WHEN error_kind IS NULL THEN coalesce(location, url)
             WHEN error_kind IN ('timeout', 'request_error') THEN url
             WHEN error_kind = 'invalid_schema'
                  AND regexp_matches(error_text, 'No connection adapters were found for ''([^'']*)''')
               THEN regexp_extract(error_text, 'No connection adapters were found for ''([^'']*)''', 1)
           END AS result_url
    FROM ends
    WHERE attempt <= 3
),
a AS (
    SELECT *, result_url IS NULL AS failed,
           coalesce(contains(result_url, 'https://news.example/articles/'), false) AS wrapped
    FROM r
),
d AS (
    SELECT request_id, any_value(run_date) AS run_date, any_value(wrapper_url) AS wrapper_url,
           min(attempt) FILTER (WHERE NOT wrapped) AS decided_attempt
    FROM a GROUP BY request_id
),
tol AS (SELECT DISTINCT url FROM tolerated_links)
SELECT d.request_id, d.run_date, d.wrapper_url, d.decided_attempt,
       CASE WHEN d.decided_attempt IS NOT NULL THEN a.result_url
            WHEN tol.url IS NOT NULL THEN d.wrapper_url END AS resolved_url,
       CASE WHEN d.decided_attempt IS NOT NULL AND a.failed THEN 'error'
            WHEN d.decided_attempt IS NOT NULL THEN 'resolved'
            WHEN tol.url IS NOT NULL THEN 'tolerated'
            ELSE 'unresolved' END AS status
FROM d
LEFT JOIN a ON a.request_id = d.request_id AND a.attempt = d.decided_attempt
LEFT JOIN tol ON tol.url = d.wrapper_url
