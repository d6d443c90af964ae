-- uses: valid_cities
WITH latest AS (
    SELECT * FROM valid_cities WHERE datetime IS NOT NULL AND locationId > 0
    QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY sent DESC) = 1
)
SELECT datetime, locationId, pid, cityName, currentConfirmedCount,
    (rank() OVER (PARTITION BY datetime, pid ORDER BY currentConfirmedCount DESC))::INTEGER
        AS rank_no
FROM latest
WHERE currentConfirmedCount > 0
QUALIFY rank_no <= 3
