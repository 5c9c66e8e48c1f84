WITH f AS (
    SELECT * FROM archive_docs
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, doc_id DESC) = 1
),
m AS ({manifest_from_archive}),
bounds AS (
    SELECT (SELECT min(run_date) FROM m) AS first_day,
           (SELECT max(run_date) FROM m) AS last_day,
           (SELECT max(modified_at) FROM f) AS now_ts
),
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS run_date FROM bounds
),
grid AS (SELECT e.edition, d.run_date FROM (SELECT DISTINCT edition FROM m) e CROSS JOIN days d),
present AS (
    SELECT edition, run_date, bool_or(artifact = 'index') AS has_index, bool_or(artifact = 'snapshot') AS has_snapshot
    FROM m GROUP BY edition, run_date
),
s AS (
    SELECT g.edition, g.run_date,
           CASE WHEN NOT coalesce(p.has_index, false) THEN 'not_yet'
                WHEN NOT coalesce(p.has_snapshot, false) THEN 'error'
                ELSE 'ok' END AS status
    FROM grid g LEFT JOIN present p USING (edition, run_date)
)
SELECT s.edition, s.run_date, s.status,
       (s.run_date = CAST(timezone('UTC', b.now_ts) AS DATE)
        AND s.status <> 'ok'
        AND CAST(timezone('UTC', b.now_ts) AS TIME) >= TIME '16:00:00') AS due
FROM s CROSS JOIN bounds b
