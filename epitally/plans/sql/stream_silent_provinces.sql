-- uses: valid_provinces
SELECT locationId, last_seen,
    lead(last_seen) OVER (PARTITION BY locationId ORDER BY last_seen) AS resumed_at
FROM (SELECT DISTINCT locationId, "timestamp" AS last_seen FROM valid_provinces)
QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > last_seen + INTERVAL 48 HOURS
