-- uses: ledger_lines
SELECT * FROM ledger_lines WHERE name IS NOT NULL
