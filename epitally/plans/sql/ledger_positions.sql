SELECT topic, "partition", "offset" AS start_offset FROM stored_offsets WHERE groupid = 'ledger'
