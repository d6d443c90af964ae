-- uses: supply_messages, named_lines
WITH rejected AS (
    SELECT "partition", "offset", coalesce(reason, 'null_key') AS old_reason,
        CASE WHEN old_reason NOT IN ('empty', 'malformed') THEN TRY(decode(value)::JSON) END AS j
    FROM supply_messages WHERE reason IS NOT NULL OR name IS NULL
), respelt AS (
    SELECT *, [
        CASE WHEN list_contains(json_keys(j), field) THEN j ->> field
            WHEN len([key FOR key IN json_keys(j) IF lower(key) = field]) = 1
            THEN j ->> ([key FOR key IN json_keys(j) IF lower(key) = field][1]) END
        FOR field IN ['name', 'from', 'count']
    ] AS fields
    FROM rejected
), repaired AS (
    SELECT "partition", "offset", old_reason, fields[1] AS name,
        if(trim(fields[2], ' ') = '採購', '采购', trim(fields[2], ' ')) AS category,
        CASE WHEN regexp_full_match(replace(fields[3], ',', ''), '-?[0-9]+')
            THEN TRY_CAST(replace(fields[3], ',', '') AS INTEGER) END AS "count",
        CASE WHEN j IS NULL THEN old_reason
            WHEN "count" IS NULL THEN 'bad_count'
            WHEN coalesce(category, '') NOT IN ('采购', '下拨', '捐赠', '消耗', '需求')
                THEN 'bad_category'
            WHEN name IS NULL THEN 'null_key'
        END AS new_reason
    FROM respelt
), stocks AS (
    SELECT name, sum(stock)::BIGINT AS stock FROM (
        SELECT name, stock FROM named_lines
        UNION ALL
        SELECT name, if(category IN ('消耗', '需求'), -1, 1) * "count"::BIGINT
        FROM repaired WHERE new_reason IS NULL
    ) GROUP BY name
)
SELECT "partition", "offset", old_reason, new_reason, stocks.name,
    CASE WHEN new_reason IS NULL THEN category END AS category,
    CASE WHEN new_reason IS NULL THEN "count" END AS "count", stock
FROM repaired LEFT JOIN stocks ON new_reason IS NULL AND stocks.name = repaired.name
