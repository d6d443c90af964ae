-- uses: valid_cities
SELECT datetime, pid, cityName, provinceShortName, locationId,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount
FROM valid_cities
WHERE datetime IS NOT NULL AND cityName IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY datetime, pid, cityName ORDER BY sent DESC) = 1
