-- uses: daily_totals
SELECT * FROM daily_totals WHERE datetime IS NOT NULL
