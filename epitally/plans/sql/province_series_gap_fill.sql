-- uses: province_daily_series
WITH calendar AS (
    SELECT locationId,
        unnest(generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY))::DATE AS day
    FROM province_daily_series GROUP BY locationId
)
SELECT c.locationId, c.day AS stat_date, s.stat_date AS source_date,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount,
    s.stat_date < c.day AS is_filled
FROM calendar c
ASOF JOIN province_daily_series s ON s.locationId = c.locationId AND s.stat_date <= c.day
