-- uses: valid_cities
WITH latest AS (
    SELECT * FROM valid_cities
    WHERE report_date IS NOT NULL AND locationId > 0 AND pid > 0 AND cityName IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationId, report_date ORDER BY sent DESC) = 1
), changes AS (
    SELECT * FROM latest
    WINDOW dated AS (PARTITION BY locationId ORDER BY report_date)
    QUALIFY cityName IS DISTINCT FROM lag(cityName) OVER dated OR pid <> lag(pid) OVER dated
)
SELECT locationId, report_date AS valid_from,
    lead(report_date) OVER (PARTITION BY locationId ORDER BY report_date) AS valid_to,
    cityName, pid
FROM changes
