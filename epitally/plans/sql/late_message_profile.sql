-- uses: distinct_messages
SELECT log_name, "partition",
    CASE
        WHEN late_us = 0 THEN 'on_time'
        WHEN late_us <= 60e6 THEN 'minute'
        WHEN late_us <= 3600e6 THEN 'hour'
        WHEN late_us <= 86400e6 THEN 'day'
        ELSE 'longer'
    END AS band,
    count(*) AS messages, max(late_us) AS max_late_us
FROM (
    SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY log_name, "partition" ORDER BY "offset")
        - epoch_us("timestamp") AS late_us
    FROM distinct_messages
)
GROUP BY ALL
