WITH c AS ({follow_redirects}),
hosted AS (
    SELECT *,
           nullif(lower(regexp_replace(regexp_replace(
               regexp_extract(last_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1),
               '^.*@', ''), ':[0-9]*$', '')), '') AS host
    FROM c
)
SELECT run_date, coalesce(error_kind, 'none') AS error_kind,
       count(*) AS attempts, avg(hops) AS avg_hops, max(hops) AS max_hops,
       count(DISTINCT host) AS publishers
FROM hosted
GROUP BY run_date, coalesce(error_kind, 'none')
