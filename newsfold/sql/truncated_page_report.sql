WITH c AS (
    SELECT *,
           html IS NOT NULL AND NOT regexp_matches(html, '(?i)</html>\s*$') AS truncated,
           html IS NOT NULL
             AND NOT contains(lower(html), '<iframe')
             AND NOT coalesce(contains(final_url, '/sorry/index'), false) AS usable
    FROM captures
),
chosen AS (
    SELECT capture_id FROM c WHERE usable
    QUALIFY row_number() OVER (PARTITION BY edition, run_date, kind, url
                               ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT edition, run_date, kind,
       count(*) FILTER (WHERE truncated) AS truncated,
       count(*) FILTER (WHERE html IS NOT NULL) AS total,
       count(*) FILTER (WHERE truncated AND capture_id IN (SELECT capture_id FROM chosen)) AS latest_truncated
FROM c
GROUP BY edition, run_date, kind
HAVING count(*) FILTER (WHERE truncated) > 0
