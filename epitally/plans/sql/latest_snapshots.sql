-- uses: newest_provinces
SELECT datetime, locationId, provinceShortName,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount
FROM newest_provinces
