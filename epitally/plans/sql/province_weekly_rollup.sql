-- uses: province_daily_series
SELECT
    CASE
        WHEN locationId IS NULL AND week_start IS NULL THEN 'all'
        WHEN locationId IS NULL THEN 'week'
        WHEN week_start IS NULL THEN 'province'
        ELSE 'province_week'
    END AS grain,
    locationId, week_start, sum(confirmedIncr)::BIGINT AS confirmedIncr,
    sum(curedIncr)::BIGINT AS curedIncr, sum(deadIncr)::BIGINT AS deadIncr,
    count(*) AS province_days
FROM (SELECT *, date_trunc('week', stat_date)::DATE AS week_start FROM province_daily_series)
GROUP BY CUBE (locationId, week_start)
HAVING province_days > 0
