-- uses: valid_reports
SELECT if(statisticsData IS NULL, pid, locationId) AS province_id, count(*) AS reports,
    count(*) FILTER (currentConfirmedCount <> confirmedCount::BIGINT - curedCount - deadCount)
        AS unbalanced,
    count(*) FILTER (
        least(currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount) < 0
    ) AS negative_counts,
    count(*) FILTER (report_date IS NULL) AS undated,
    count(*) FILTER (provinceShortName IS NULL) AS nameless,
    count(*) - count(DISTINCT value) AS repeats
FROM valid_reports
GROUP BY province_id
