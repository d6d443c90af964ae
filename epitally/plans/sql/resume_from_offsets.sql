-- uses: ledger_positions
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
    start_offset
FROM supply_log JOIN ledger_positions USING (topic, "partition")
WHERE "offset" >= start_offset
