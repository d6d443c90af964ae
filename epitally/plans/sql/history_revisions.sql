-- uses: history_rows
WITH published AS (
    SELECT * FROM history_rows WHERE dateId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sent, dateId ORDER BY entry_no DESC) = 1
)
SELECT locationId, dateId, "partition", "offset", "timestamp",
    lag(confirmedCount) OVER (PARTITION BY locationId, dateId ORDER BY sent) AS old_count,
    confirmedCount AS new_count
FROM published
QUALIFY old_count <> new_count
