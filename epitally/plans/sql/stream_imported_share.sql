-- uses: latest_snapshots, serve_city_map
SELECT p.datetime, p.locationId, p.confirmedCount::BIGINT AS confirmedCount,
    c.confirmedCount::BIGINT AS imported_count,
    p.confirmedCount::BIGINT - c.confirmedCount AS local_count,
    CASE WHEN p.confirmedCount > 0 THEN c.confirmedCount / p.confirmedCount END AS imported_share
FROM latest_snapshots p
JOIN serve_city_map c ON c.datetime = p.datetime AND c.pid = p.locationId
WHERE c.cityName = '境外输入'
