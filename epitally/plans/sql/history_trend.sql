-- uses: history_rows
SELECT dateId,
    sum(confirmedIncr)::BIGINT AS confirmedIncr,
    sum(confirmedCount)::BIGINT AS confirmedCount,
    sum(suspectedCount)::BIGINT AS suspectedCount,
    sum(curedCount)::BIGINT AS curedCount,
    sum(deadCount)::BIGINT AS deadCount
FROM history_rows
GROUP BY dateId
