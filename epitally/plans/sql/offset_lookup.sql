SELECT topic, "partition", "offset"
FROM stored_offsets
WHERE groupid = 'ledger' AND topic = 'supplies'
