-- uses: supply_ledger_job, ledger_positions
SELECT 'ledger' AS kind, name, NULL::BIGINT AS "partition", stock AS amount FROM supply_ledger_job
UNION ALL
SELECT 'offset', topic, "partition", max(start_offset)
FROM (
    SELECT * FROM ledger_positions
    UNION ALL
    SELECT topic, "partition", "offset" + 1 FROM supply_log
)
GROUP BY ALL
