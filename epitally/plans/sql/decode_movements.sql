-- uses: ledger_lines
SELECT "partition", "offset", "timestamp", name, category, "count" FROM ledger_lines
