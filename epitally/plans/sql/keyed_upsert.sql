-- uses: latest_snapshots
WITH same AS (
    SELECT * FROM latest_snapshots INTERSECT SELECT * FROM stored_provinces
), changed AS (
    SELECT * FROM latest_snapshots EXCEPT SELECT * FROM stored_provinces
)
SELECT *, 'same' AS action FROM same
UNION ALL
SELECT *, 'replaced' FROM changed SEMI JOIN stored_provinces USING (datetime, locationId)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN stored_provinces USING (datetime, locationId)
UNION ALL
SELECT *, 'untouched' FROM stored_provinces ANTI JOIN latest_snapshots USING (datetime, locationId)
