-- uses: case_report_job, serve_province_latest, supply_crash_recovery
SELECT target, date_key AS label, location_id AS id, provinceShortName AS detail,
    confirmedCount AS amount, NULL::BIGINT AS old_amount
FROM case_report_job WHERE target <> 'provinces'
UNION ALL
SELECT 'provinces', datetime, locationId, served.provinceShortName, served.confirmedCount,
    earlier.confirmedCount
FROM serve_province_latest served LEFT JOIN stored_provinces earlier USING (datetime, locationId)
UNION ALL
SELECT 'ledger', name, NULL, NULL, amount, stock
FROM supply_crash_recovery LEFT JOIN stored_ledger USING (name) WHERE kind = 'ledger'
UNION ALL
SELECT 'offsets', topic, "partition", groupid, coalesce(amount, "offset"), "offset"
FROM stored_offsets FULL JOIN (
    SELECT name AS topic, "partition", 'ledger' AS groupid, amount
    FROM supply_crash_recovery WHERE kind = 'offset'
) USING (topic, "partition", groupid)
