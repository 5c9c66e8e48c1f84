SELECT edition, run_date, kind, url,
       count(*) AS captures,
       count(*) FILTER (WHERE html IS NOT NULL
                          AND NOT contains(lower(html), '<iframe')
                          AND NOT coalesce(contains(final_url, '/sorry/index'), false)) AS usable,
       count(*) FILTER (WHERE contains(lower(html), '<iframe')) AS consent,
       count(*) FILTER (WHERE html IS NULL) AS failed,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 1000000 AS span_seconds
FROM captures
GROUP BY edition, run_date, kind, url
HAVING count(*) > 1
