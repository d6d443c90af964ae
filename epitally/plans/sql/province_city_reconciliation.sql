-- uses: latest_snapshots, serve_city_map
WITH own AS (
    SELECT datetime, locationId AS province_id, confirmedCount::BIGINT AS province_count
    FROM latest_snapshots
), summed AS (
    SELECT datetime, pid AS province_id, sum(confirmedCount)::BIGINT AS city_count, count(*) AS n
    FROM serve_city_map GROUP BY ALL
)
SELECT datetime, province_id, province_count, city_count, coalesce(n, 0) AS cities,
    province_count - city_count AS difference,
    CASE
        WHEN province_count IS NULL THEN 'no_province'
        WHEN city_count IS NULL THEN 'no_cities'
        WHEN difference = 0 THEN 'match'
        ELSE 'differs'
    END AS status
FROM own FULL JOIN summed USING (datetime, province_id)
