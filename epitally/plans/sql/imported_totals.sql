-- uses: valid_cities
SELECT datetime, provinceShortName, pid, sum(confirmedCount)::BIGINT AS confirmedCount
FROM valid_cities
WHERE cityName = '境外输入'
GROUP BY ALL
