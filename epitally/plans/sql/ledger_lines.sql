-- uses: supply_messages
SELECT * EXCLUDE (reason),
    "timestamp"::DATE AS day,
    date_trunc('week', "timestamp")::DATE AS week_start,
    if(category = '采购', "count"::BIGINT, 0) AS purchased,
    if(category = '下拨', "count"::BIGINT, 0) AS allocated,
    if(category = '捐赠', "count"::BIGINT, 0) AS donated,
    if(category = '消耗', -("count"::BIGINT), 0) AS consumed,
    if(category = '需求', -("count"::BIGINT), 0) AS demanded,
    purchased + allocated + donated + consumed + demanded AS stock
FROM supply_messages
WHERE reason IS NULL
