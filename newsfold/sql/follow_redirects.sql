WITH h AS (SELECT DISTINCT * FROM redirect_hops),
ends AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY hop_no DESC, hop_id DESC) = 1
),
n AS (SELECT request_id, attempt, count(DISTINCT hop_no) AS hops FROM h GROUP BY request_id, attempt)
SELECT e.request_id, e.attempt, e.run_date, e.wrapper_url, n.hops,
       e.url AS last_url, e.location AS end_location, e.error_kind, e.error_text
FROM ends e JOIN n USING (request_id, attempt)
