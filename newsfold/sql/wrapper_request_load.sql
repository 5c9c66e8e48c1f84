WITH h AS (SELECT DISTINCT * FROM redirect_hops),
per AS (
    SELECT run_date, wrapper_url, count(DISTINCT request_id) AS requests, count(*) AS hop_rows
    FROM h GROUP BY run_date, wrapper_url
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_date ORDER BY requests DESC, wrapper_url) AS rnk,
           sum(hop_rows) OVER (PARTITION BY run_date) AS total
    FROM per
)
SELECT run_date, CAST(rnk AS INTEGER) AS rank, wrapper_url, requests, hop_rows, hop_rows / total AS share
FROM ranked
WHERE rnk <= 20
