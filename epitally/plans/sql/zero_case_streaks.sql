-- uses: province_daily_series
WITH clear AS (
    SELECT locationId, stat_date FROM province_daily_series WHERE confirmedIncr <= 0
), starts AS (
    SELECT * FROM clear EXCEPT SELECT locationId, stat_date + 1 FROM clear
), ends AS (
    SELECT * FROM clear EXCEPT SELECT locationId, stat_date - 1 FROM clear
)
SELECT s.locationId, s.stat_date AS start_date, e.stat_date AS end_date,
    (e.stat_date - s.stat_date + 1)::BIGINT AS streak_days,
    e.stat_date = (
        SELECT max(stat_date) FROM province_daily_series p WHERE p.locationId = s.locationId
    ) AS ongoing
FROM starts s ASOF JOIN ends e ON e.locationId = s.locationId AND e.stat_date >= s.stat_date
