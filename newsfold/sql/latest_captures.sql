WITH c AS (
    SELECT *,
           count(*) OVER (PARTITION BY edition, run_date, kind, url) AS n_captures,
           html IS NOT NULL
             AND NOT contains(lower(html), '<iframe')
             AND NOT coalesce(contains(final_url, '/sorry/index'), false) AS usable
    FROM captures
)
SELECT edition, run_date, kind, url, capture_id, final_url, html, fetched_at, n_captures
FROM c
WHERE usable
QUALIFY row_number() OVER (PARTITION BY edition, run_date, kind, url
                           ORDER BY fetched_at DESC, capture_id DESC) = 1
