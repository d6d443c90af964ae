-- uses: valid_provinces, valid_cities, history_rows
WITH facts AS (
    SELECT 'totals' AS target, datetime AS date_key, 0 AS id, '' AS name, sent, confirmedCount
    FROM valid_provinces
    UNION ALL
    SELECT 'provinces', datetime, locationId, '', sent, confirmedCount FROM valid_provinces
    UNION ALL
    SELECT 'trend', dateId, 0, '', sent, confirmedCount FROM history_rows
    UNION ALL
    SELECT 'imported', datetime, pid, provinceShortName, sent, confirmedCount
    FROM valid_cities WHERE cityName = '境外输入'
), received AS (
    SELECT *, unnest(if(sent.t < TIMESTAMP '2024-02-01', [1, 2], [2])) AS run_no
    FROM facts WHERE date_key IS NOT NULL AND name IS NOT NULL
), served AS (
    SELECT run_no, target, date_key,
        if(target = 'provinces', arg_max(confirmedCount, sent), sum(confirmedCount)) AS cases
    FROM received GROUP BY run_no, target, date_key, id, name
)
SELECT run_no, target, date_key, count(*) AS table_rows, sum(cases)::BIGINT AS confirmedCount
FROM served
GROUP BY ALL
