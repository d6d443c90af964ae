-- uses: ledger_lines
SELECT "partition", "offset", name, purchased, allocated, donated, consumed, demanded, stock
FROM ledger_lines
