-- uses: valid_provinces, newest_provinces
SELECT datetime, count(*) AS provinces, reports,
    sum(currentConfirmedCount)::BIGINT AS currentConfirmedCount,
    sum(confirmedCount)::BIGINT AS confirmedCount,
    sum(suspectedCount)::BIGINT AS suspectedCount,
    sum(curedCount)::BIGINT AS curedCount,
    sum(deadCount)::BIGINT AS deadCount
FROM newest_provinces
JOIN (SELECT datetime, count(*) AS reports FROM valid_provinces GROUP BY ALL) USING (datetime)
GROUP BY ALL
