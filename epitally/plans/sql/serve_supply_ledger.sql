-- uses: supply_ledger
SELECT * FROM supply_ledger WHERE name IS NOT NULL
