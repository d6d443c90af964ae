-- uses: offset_ranges
WITH committed AS (
    SELECT topic, "partition", 'ledger' AS groupid, until_offset AS "offset" FROM offset_ranges
)
SELECT * FROM committed
UNION ALL
SELECT * FROM stored_offsets ANTI JOIN committed USING (topic, "partition", groupid)
