-- uses: serve_city_map
SELECT datetime,
    (row_number() OVER (that_date ORDER BY confirmedCount DESC, pid))::INTEGER AS rank_no,
    pid, provinceShortName, confirmedCount,
    CASE WHEN sum(confirmedCount) OVER that_date > 0
        THEN confirmedCount / sum(confirmedCount) OVER that_date END AS share
FROM serve_city_map
WHERE cityName = '境外输入'
WINDOW that_date AS (PARTITION BY datetime)
QUALIFY rank_no <= 10
