WITH f AS ({first_resolved_attempt})
SELECT run_date, status,
       count(*) AS requests,
       count(DISTINCT wrapper_url) AS wrappers,
       avg(decided_attempt) AS avg_attempt
FROM f
GROUP BY run_date, status
