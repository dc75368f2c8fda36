SELECT *, abbreviation AS driver
FROM qualifying_results
WHERE abbreviation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round_number, abbreviation ORDER BY row_id DESC) = 1
