WITH s AS ({run_status}),
bad AS (
    SELECT *, run_date - CAST(row_number() OVER (PARTITION BY edition ORDER BY run_date) AS INTEGER) AS grp
    FROM s WHERE status <> 'ok'
)
SELECT edition, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS days,
       CASE WHEN bool_and(status = 'not_yet') THEN 'not_yet'
            WHEN bool_and(status = 'error') THEN 'error'
            ELSE 'mixed' END AS kind
FROM bad
GROUP BY edition, grp
