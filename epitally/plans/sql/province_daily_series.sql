-- uses: history_rows
SELECT locationId, try_strptime(dateId, '%Y%m%d')::DATE AS stat_date, provinceShortName,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount,
    currentConfirmedIncr, confirmedIncr, suspectedCountIncr, curedIncr, deadIncr
FROM history_rows
WHERE regexp_full_match(dateId, '[0-9]{8}') AND dateId >= '0001' AND stat_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationId, dateId ORDER BY sent DESC, entry_no DESC) = 1
