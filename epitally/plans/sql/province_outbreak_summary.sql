-- uses: province_daily_series
SELECT locationId,
    min(stat_date) FILTER (confirmedCount > 0) OVER province AS first_case_date,
    first_value(stat_date) OVER (province ORDER BY confirmedIncr DESC, stat_date) AS peak_date,
    max(confirmedIncr) OVER province AS peak_incr,
    stat_date AS last_date, confirmedCount,
    CASE WHEN confirmedCount > 0 THEN deadCount / confirmedCount END AS fatality_rate,
    CASE WHEN confirmedCount > 0 THEN curedCount / confirmedCount END AS recovery_rate
FROM province_daily_series
WINDOW province AS (PARTITION BY locationId)
QUALIFY stat_date = max(stat_date) OVER province
