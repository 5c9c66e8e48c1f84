WITH h AS (SELECT DISTINCT * FROM redirect_hops),
ends AS (
    SELECT * FROM h
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY hop_no DESC, hop_id DESC) = 1
),
r AS (
    SELECT request_id, attempt,
           CASE
             WHEN error_kind IS NULL THEN coalesce(location, url)
             WHEN error_kind IN ('timeout', 'request_error') THEN url
             WHEN error_kind = 'invalid_schema'
                  AND regexp_matches(error_text, 'No connection adapters were found for ''([^'']*)''')
               THEN regexp_extract(error_text, 'No connection adapters were found for ''([^'']*)''', 1)
           END AS result_url
    FROM ends
)
SELECT request_id, attempt, result_url,
       result_url IS NULL AS failed,
       coalesce(contains(result_url, 'https://news.example/articles/'), false) AS wrapped
FROM r
