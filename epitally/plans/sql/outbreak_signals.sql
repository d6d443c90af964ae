-- uses: province_daily_series, city_new_cases
WITH days AS (
    SELECT 'province' AS level, locationId, stat_date, greatest(confirmedIncr, 0)::BIGINT AS cases
    FROM province_daily_series
    UNION ALL
    SELECT 'city', locationId, report_date, greatest(new_confirmed, 0)
    FROM city_new_cases WHERE days_since = 1
)
SELECT today.*, count(past.cases) AS baseline_days, avg(past.cases) AS expected,
    CASE WHEN baseline_days >= 2
        THEN (today.cases - expected) / greatest(stddev_samp(past.cases), 1) END AS score,
    coalesce(score > 3.000000001, false) AS flagged
FROM days today LEFT JOIN days past
    ON past.level = today.level AND past.locationId = today.locationId
    AND today.stat_date - past.stat_date BETWEEN 3 AND 9
GROUP BY today.level, today.locationId, today.stat_date, today.cases
