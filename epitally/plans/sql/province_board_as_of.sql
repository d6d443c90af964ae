-- uses: valid_provinces
SELECT as_of, locationId, report_date, provinceShortName,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount
FROM (
    SELECT *, unnest([DATE '2024-01-15', DATE '2024-02-01', DATE '2024-03-01']) AS as_of
    FROM valid_provinces
)
WHERE report_date IS NOT NULL AND "timestamp" < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, locationId ORDER BY report_date DESC, sent DESC) = 1
