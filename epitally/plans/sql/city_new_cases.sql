-- uses: valid_cities
WITH latest AS (
    SELECT * FROM valid_cities WHERE report_date IS NOT NULL AND locationId > 0
    QUALIFY row_number() OVER (PARTITION BY locationId, report_date ORDER BY sent DESC) = 1
)
SELECT locationId, report_date, cityName,
    confirmedCount::BIGINT - lag(confirmedCount) OVER dated AS new_confirmed,
    curedCount::BIGINT - lag(curedCount) OVER dated AS new_cured,
    deadCount::BIGINT - lag(deadCount) OVER dated AS new_dead,
    (report_date - lag(report_date) OVER dated)::INTEGER AS days_since
FROM latest
WINDOW dated AS (PARTITION BY locationId ORDER BY report_date)
