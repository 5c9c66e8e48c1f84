WITH h AS (SELECT DISTINCT request_id, attempt, wrapper_url, hop_no, url FROM redirect_hops),
f AS (SELECT request_id, attempt, url, min(hop_no) AS first_no FROM h GROUP BY request_id, attempt, url),
rep AS (
    SELECT h.request_id, h.attempt, h.wrapper_url, h.url, h.hop_no, h.hop_no - f.first_no AS cycle
    FROM h JOIN f USING (request_id, attempt, url)
    WHERE h.hop_no > f.first_no
    QUALIFY row_number() OVER (PARTITION BY h.request_id, h.attempt ORDER BY h.hop_no) = 1
),
n AS (SELECT request_id, attempt, count(DISTINCT hop_no) AS hops FROM h GROUP BY request_id, attempt)
SELECT rep.request_id, rep.attempt, rep.wrapper_url, rep.url AS first_repeat,
       CAST(rep.cycle AS INTEGER) AS cycle_len, n.hops
FROM rep JOIN n USING (request_id, attempt)
