WITH c AS (
    SELECT edition, run_date, kind,
           epoch_us(fetched_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP)) AS late_by
    FROM captures
)
SELECT edition, run_date, kind,
       count(*) FILTER (WHERE late_by >= 0) AS late,
       count(*) AS total,
       max(late_by) FILTER (WHERE late_by >= 0) // 60000000 AS max_delay_minutes
FROM c
GROUP BY edition, run_date, kind
HAVING count(*) FILTER (WHERE late_by >= 0) > 0
