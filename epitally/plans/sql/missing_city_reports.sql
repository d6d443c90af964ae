-- uses: newest_provinces, valid_cities
WITH listed AS (
    SELECT DISTINCT datetime, locationId, unnest(TRY(cities ->> '$[*].cityName')) AS cityName,
        provinceShortName
    FROM newest_provinces
    WHERE TRY(json_type(cities)) = 'ARRAY'
        AND list_has_all(['OBJECT'], TRY(json_type(cities, '$[*]')))
)
SELECT * FROM listed l
WHERE cityName IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM valid_cities c
    WHERE c.datetime = l.datetime AND c.pid = l.locationId AND c.cityName = l.cityName
)
