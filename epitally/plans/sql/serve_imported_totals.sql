-- uses: imported_totals
SELECT * FROM imported_totals WHERE datetime IS NOT NULL AND provinceShortName IS NOT NULL
