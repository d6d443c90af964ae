-- uses: serve_daily_totals, latest_snapshots, serve_history_trend, serve_imported_totals
SELECT target, coalesce(datetime, dateId) AS date_key, coalesce(locationId, pid) AS location_id,
    provinceShortName,
    currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount, confirmedIncr
FROM (
    SELECT 'totals' AS target, * FROM serve_daily_totals
    UNION ALL BY NAME
    SELECT 'provinces' AS target, * FROM latest_snapshots
    UNION ALL BY NAME
    SELECT 'trend' AS target, * FROM serve_history_trend
    UNION ALL BY NAME
    SELECT 'imported' AS target, * FROM serve_imported_totals
)
