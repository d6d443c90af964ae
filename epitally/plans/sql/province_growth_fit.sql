-- uses: province_daily_series
WITH points AS (
    SELECT locationId, max(stat_date) OVER (PARTITION BY locationId) AS last_date,
        stat_date - last_date AS x, ln(1.0::DOUBLE + greatest(confirmedIncr, 0)) AS y
    FROM province_daily_series
)
SELECT locationId, last_date, count(*) AS points,
    exp(regr_slope(y, x)) AS daily_factor, exp(regr_intercept(y, x)) AS level
FROM points
WHERE x > -14
GROUP BY ALL
HAVING count(*) >= 3
