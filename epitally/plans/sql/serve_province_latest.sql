-- uses: latest_snapshots
SELECT * FROM latest_snapshots
UNION ALL
SELECT * FROM stored_provinces ANTI JOIN latest_snapshots USING (datetime, locationId)
