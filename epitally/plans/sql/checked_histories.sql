-- uses: valid_provinces
-- Province reports with the elements of their history, and whether all of those are good.
WITH lists AS (
    SELECT *, CASE WHEN TRY(json_type(statisticsData)) = 'ARRAY'
        THEN json_extract(statisticsData, '$[*]') END AS entries
    FROM valid_provinces
)
SELECT *, entries IS NOT NULL AND len(list_filter(entries, lambda e:
    json_type(e) IS DISTINCT FROM 'OBJECT' OR len(list_filter(
        e ->> ['currentConfirmedCount', 'confirmedCount', 'suspectedCount', 'curedCount',
               'deadCount', 'currentConfirmedIncr', 'confirmedIncr', 'suspectedCountIncr',
               'curedIncr', 'deadIncr', 'locationId'],
        lambda n: n IS NOT NULL
            AND NOT (regexp_full_match(n, '-?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL)
    )) > 0
)) = 0 AS good
FROM lists
