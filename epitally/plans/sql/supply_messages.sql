-- Every row of the supply log with its fields, and the reason why it is invalid, if it is.
WITH texts AS (
    SELECT *, TRY(decode(value)) AS text FROM supply_log
), objects AS (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text::JSON END AS j FROM texts
)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", value,
    j ->> 'name' AS name,
    j ->> 'from' AS category,
    CASE WHEN regexp_full_match(j ->> 'count', '-?[0-9]+')
        THEN TRY_CAST(j ->> 'count' AS INTEGER) END AS "count",
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN j IS NULL THEN 'malformed'
        WHEN "count" IS NULL THEN 'bad_count'
        WHEN coalesce(category, '') NOT IN ('采购', '下拨', '捐赠', '消耗', '需求') THEN 'bad_category'
    END AS reason
FROM objects
