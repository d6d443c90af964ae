-- uses: distinct_messages
SELECT log_name, "partition", "offset" + 1 AS from_offset,
    lead("offset") OVER (PARTITION BY log_name, "partition" ORDER BY "offset") AS until_offset,
    until_offset - from_offset AS missing
FROM distinct_messages
QUALIFY missing > 0
