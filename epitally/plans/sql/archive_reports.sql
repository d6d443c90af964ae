-- uses: valid_provinces, valid_cities, history_rows
SELECT archive, "timestamp"::DATE AS sent_date, count(*) AS stored_rows,
    count(DISTINCT locationId) AS locations, sum(confirmedCount)::BIGINT AS confirmedCount
FROM (
    SELECT 'province' AS archive, "timestamp", locationId, confirmedCount FROM valid_provinces
    UNION ALL
    SELECT 'city', "timestamp", locationId, confirmedCount FROM valid_cities
    UNION ALL
    SELECT 'history', "timestamp", locationId, confirmedCount FROM history_rows
)
GROUP BY ALL
