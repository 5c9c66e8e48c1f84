WITH f AS (
    SELECT * FROM archive_docs
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, doc_id DESC) = 1
),
typed AS (
    SELECT regexp_extract(path, '^data/([^/]+)/', 1) AS edition,
           TRY_CAST(regexp_extract(path, '_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE) AS run_date,
           CASE WHEN regexp_matches(path, '^data/[^/]+/full_coverage_by_category_\d{4}-\d{2}-\d{2}\.json$') THEN 'index'
                WHEN regexp_matches(path, '^data/[^/]+/headlines_\d{4}-\d{2}-\d{2}\.json$') THEN 'snapshot'
           END AS artifact
    FROM f
)
SELECT DISTINCT edition, run_date, artifact
FROM typed
WHERE artifact IS NOT NULL AND run_date IS NOT NULL
