-- uses: latest_snapshots
SELECT *, true AS rebuilt FROM latest_snapshots
UNION ALL
SELECT *, false FROM stored_provinces ANTI JOIN latest_snapshots USING (datetime)
