WITH f AS ({first_resolved_attempt})
SELECT run_date, wrapper_url,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT (status, coalesce(resolved_url, chr(0) || 'null'))) AS outcomes,
       list_sort(list_distinct(list(resolved_url) FILTER (WHERE resolved_url IS NOT NULL))) AS resolved_urls
FROM f
GROUP BY run_date, wrapper_url
HAVING count(DISTINCT request_id) >= 2
   AND count(DISTINCT (status, coalesce(resolved_url, chr(0) || 'null'))) > 1
