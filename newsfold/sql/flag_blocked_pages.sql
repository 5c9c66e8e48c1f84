SELECT capture_id,
       kind,
       coalesce(contains(lower(html), '<iframe'), false) AS consent,
       coalesce(contains(final_url, '/sorry/index'), false) AS challenge,
       html IS NULL AS failed
FROM captures
