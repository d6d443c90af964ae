-- uses: valid_cities
WITH RECURSIVE known AS (
    SELECT DISTINCT pid, locationId, cityName
    FROM valid_cities WHERE pid > 0 AND locationId > 0 AND cityName IS NOT NULL
), reached AS (
    SELECT pid, locationId, locationId AS other FROM known
    UNION
    SELECT r.pid, r.locationId, b.locationId
    FROM reached r
    JOIN known a ON a.pid = r.pid AND a.locationId = r.other
    JOIN known b ON b.pid = a.pid AND b.cityName = a.cityName
)
SELECT pid, locationId, cityName, city_id, count(*) OVER (PARTITION BY pid, city_id) AS aliases
FROM known
JOIN (SELECT pid, locationId, min(other) AS city_id FROM reached GROUP BY ALL)
    USING (pid, locationId)
