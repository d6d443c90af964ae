-- uses: checked_histories
SELECT row_id, sent, "timestamp", "partition", "offset", (place - 1)::INTEGER AS entry_no,
    e ->> 'dateId' AS dateId, provinceShortName, locationId,
    coalesce((e ->> 'currentConfirmedCount')::INTEGER, 0) AS currentConfirmedCount,
    coalesce((e ->> 'confirmedCount')::INTEGER, 0) AS confirmedCount,
    coalesce((e ->> 'suspectedCount')::INTEGER, 0) AS suspectedCount,
    coalesce((e ->> 'curedCount')::INTEGER, 0) AS curedCount,
    coalesce((e ->> 'deadCount')::INTEGER, 0) AS deadCount,
    coalesce((e ->> 'currentConfirmedIncr')::INTEGER, 0) AS currentConfirmedIncr,
    coalesce((e ->> 'confirmedIncr')::INTEGER, 0) AS confirmedIncr,
    coalesce((e ->> 'suspectedCountIncr')::INTEGER, 0) AS suspectedCountIncr,
    coalesce((e ->> 'curedIncr')::INTEGER, 0) AS curedIncr,
    coalesce((e ->> 'deadIncr')::INTEGER, 0) AS deadIncr
FROM (
    SELECT row_id, sent, "timestamp", "partition", "offset", provinceShortName, locationId,
        unnest(entries) AS e, generate_subscripts(entries, 1) AS place
    FROM checked_histories
    WHERE good
)
