-- uses: report_messages, supply_messages
WITH objects AS (
    SELECT DISTINCT log_name, "partition", "offset", "timestamp"::DATE AS sent_date, expected,
        TRY(decode(value))::JSON AS j
    FROM (
        SELECT 'report_log' AS log_name, *, [
            'provinceName', 'provinceShortName', 'cityName', 'currentConfirmedCount',
            'confirmedCount', 'suspectedCount', 'curedCount', 'deadCount', 'locationId', 'pid',
            'cities', 'statisticsData', 'datetime'
        ] AS expected FROM report_messages
        UNION ALL BY NAME
        SELECT 'supply_log' AS log_name, *, ['name', 'from', 'count'] AS expected
        FROM supply_messages
    )
    WHERE coalesce(reason, '') NOT IN ('empty', 'malformed')
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(j) || expected)) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY log_name, sent_date) AS of_day FROM objects)
), kinds AS (
    SELECT *, CASE coalesce(json_type(j, '/' || replace(replace(field, '~', '~0'), '/', '~1')), '')
        WHEN '' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS kind
    FROM fields
)
SELECT log_name, sent_date, field, kind, bool_or(list_contains(expected, field)) AS declared,
    count(*) AS messages, count(*) / of_day AS share,
    min(sent_date) OVER (PARTITION BY log_name, field, kind) AS first_date
FROM kinds GROUP BY log_name, sent_date, field, kind, of_day
