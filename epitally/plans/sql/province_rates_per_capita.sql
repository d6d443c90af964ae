-- uses: province_daily_series
WITH days AS (
    SELECT *, 1e5 * sum(currentConfirmedCount) FILTER (population > 0) OVER same_day
        / sum(population) OVER same_day AS national
    FROM province_daily_series LEFT JOIN (
        SELECT locationId, population FROM province_population WHERE population > 0
    ) USING (locationId)
    WINDOW same_day AS (PARTITION BY stat_date)
)
SELECT locationId, stat_date, population, 1e5 * currentConfirmedCount / population AS active_rate,
    1e5 * confirmedCount / population AS case_rate, 1e5 * deadCount / population AS death_rate,
    CASE WHEN national > 0 THEN active_rate / national END AS national_ratio
FROM days
