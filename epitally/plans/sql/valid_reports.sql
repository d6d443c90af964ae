-- uses: report_messages
-- `sent` orders messages from the oldest to the newest; `row_id` tells repeated rows apart.
SELECT row_number() OVER () AS row_id, "partition", "offset", "timestamp", value,
    {t: "timestamp", p: "partition", o: "offset"} AS sent,
    j ->> 'provinceName' AS provinceName,
    j ->> 'provinceShortName' AS provinceShortName,
    j ->> 'cityName' AS cityName,
    coalesce((j ->> 'currentConfirmedCount')::INTEGER, 0) AS currentConfirmedCount,
    coalesce((j ->> 'confirmedCount')::INTEGER, 0) AS confirmedCount,
    coalesce((j ->> 'suspectedCount')::INTEGER, 0) AS suspectedCount,
    coalesce((j ->> 'curedCount')::INTEGER, 0) AS curedCount,
    coalesce((j ->> 'deadCount')::INTEGER, 0) AS deadCount,
    coalesce((j ->> 'locationId')::BIGINT, 0) AS locationId,
    coalesce((j ->> 'pid')::BIGINT, 0) AS pid,
    j ->> 'cities' AS cities,
    j ->> 'statisticsData' AS statisticsData,
    j ->> 'datetime' AS datetime,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND datetime >= '0001'
        THEN TRY_CAST(datetime AS DATE) END AS report_date
FROM report_messages
WHERE reason IS NULL
