-- uses: supply_messages
SELECT "partition", "offset", coalesce(reason, 'null_key') AS reason,
    octet_length(value) AS value_bytes
FROM supply_messages
WHERE supply_messages.reason IS NOT NULL OR name IS NULL
