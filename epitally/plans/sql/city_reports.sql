-- uses: valid_cities
SELECT "partition", "offset", datetime, provinceShortName, cityName, locationId, pid,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount
FROM valid_cities
