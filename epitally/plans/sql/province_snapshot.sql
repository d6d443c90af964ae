-- uses: valid_provinces
SELECT "partition", "offset", datetime, locationId, provinceShortName,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount
FROM valid_provinces
