-- Every row of the report log with its JSON object, and the reason why it is invalid, if it is.
WITH texts AS (
    SELECT *, TRY(decode(value)) AS text FROM report_log
), objects AS (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text::JSON END AS j FROM texts
)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", value, j,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN j IS NULL THEN 'malformed'
        WHEN len(list_filter(
            j ->> ['currentConfirmedCount', 'confirmedCount', 'suspectedCount', 'curedCount',
                   'deadCount', 'locationId', 'pid'],
            lambda n: n IS NOT NULL
                AND NOT (regexp_full_match(n, '-?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL)
        )) > 0 THEN 'bad_number'
    END AS reason
FROM objects
