SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
    count(*) AS messages
FROM supply_log
GROUP BY ALL
