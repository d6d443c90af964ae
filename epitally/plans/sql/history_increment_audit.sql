-- uses: province_daily_series
WITH pairs AS (
    SELECT locationId, stat_date,
        unnest(['currentConfirmedCount', 'confirmedCount', 'suspectedCount', 'curedCount',
                'deadCount']) AS measure,
        unnest([currentConfirmedCount, confirmedCount, suspectedCount, curedCount,
                deadCount])::BIGINT AS level,
        unnest([currentConfirmedIncr, confirmedIncr, suspectedCountIncr, curedIncr,
                deadIncr])::BIGINT AS supplied
    FROM province_daily_series
)
SELECT today.locationId, today.stat_date, today.measure, today.supplied,
    today.level - before.level AS derived
FROM pairs today
JOIN pairs before ON before.locationId = today.locationId AND before.measure = today.measure
    AND before.stat_date = today.stat_date - 1
WHERE today.supplied <> derived
