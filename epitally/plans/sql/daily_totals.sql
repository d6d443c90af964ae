-- uses: valid_provinces
SELECT datetime,
    sum(currentConfirmedCount)::BIGINT AS currentConfirmedCount,
    sum(confirmedCount)::BIGINT AS confirmedCount,
    sum(suspectedCount)::BIGINT AS suspectedCount,
    sum(curedCount)::BIGINT AS curedCount,
    sum(deadCount)::BIGINT AS deadCount
FROM valid_provinces
GROUP BY datetime
