-- uses: province_daily_series
WITH fortnights AS (
    SELECT a.locationId, a.stat_date, a.stat_date - b.stat_date AS age, b.confirmedIncr
    FROM province_daily_series a
    JOIN province_daily_series b
        ON b.locationId = a.locationId AND a.stat_date - b.stat_date BETWEEN 0 AND 13
)
SELECT locationId, stat_date,
    (sum(confirmedIncr) FILTER (age < 7))::BIGINT AS cases_7d,
    count(*) FILTER (age < 7) AS days_7d,
    (sum(confirmedIncr) FILTER (age >= 7))::BIGINT AS prior_7d,
    CASE WHEN count(*) = 14 AND prior_7d > 0 THEN cases_7d / prior_7d END AS growth
FROM fortnights
GROUP BY locationId, stat_date
