SELECT DISTINCT log_name, topic, "partition", "offset",
    make_timestamp(epoch_us("timestamp")) AS "timestamp"
FROM (
    SELECT 'report_log' AS log_name, * FROM report_log
    UNION ALL
    SELECT 'supply_log', * FROM supply_log
)
