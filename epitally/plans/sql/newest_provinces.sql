-- uses: valid_provinces
SELECT * FROM valid_provinces
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY sent DESC) = 1
