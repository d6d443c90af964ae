-- uses: report_messages, checked_histories, history_rows, valid_cities
SELECT "partition", "offset", reason, octet_length(value) AS value_bytes
FROM (
    SELECT "partition", "offset", reason, value FROM report_messages WHERE reason IS NOT NULL
    UNION ALL
    SELECT "partition", "offset", if(good, 'null_key', 'bad_history'), value
    FROM checked_histories
    WHERE NOT good OR datetime IS NULL
        OR row_id IN (SELECT row_id FROM history_rows WHERE dateId IS NULL)
    UNION ALL
    SELECT "partition", "offset", 'null_key', value
    FROM valid_cities
    WHERE cityName = '境外输入' AND (datetime IS NULL OR provinceShortName IS NULL)
)
