-- uses: province_daily_series
-- The closed form of isotonic regression: a day's value is the greatest, over all first days up to
-- it, of the least mean over the stretches from that first day that include it.
WITH days AS (
    SELECT locationId, stat_date, confirmedCount, row_number() OVER dated AS n,
        sum(confirmedCount) OVER dated AS total
    FROM province_daily_series
    WINDOW dated AS (PARTITION BY locationId ORDER BY stat_date)
), stretches AS (
    SELECT b.locationId, b.stat_date, b.confirmedCount,
        min((b.total - a.total + a.confirmedCount) / (b.n - a.n + 1))
            OVER (PARTITION BY a.locationId, a.n ORDER BY b.n DESC) AS least_mean
    FROM days a JOIN days b ON a.locationId = b.locationId AND a.n <= b.n
)
SELECT locationId, stat_date, confirmedCount, max(least_mean) AS repaired
FROM stretches
GROUP BY ALL
