-- uses: province_daily_series
WITH paired AS (
    SELECT locationId, outcome, (later.stat_date - onset.stat_date)::INTEGER AS delay_days,
        greatest(onset.confirmedIncr, 0) AS cases,
        greatest(if(outcome = 'dead', later.deadIncr, later.curedIncr), 0) AS events
    FROM province_daily_series onset JOIN province_daily_series later USING (locationId),
        (VALUES ('dead'), ('cured')) AS outcomes(outcome)
    WHERE delay_days BETWEEN 0 AND 28
), near_best AS (
    SELECT locationId, outcome, delay_days, count(*) AS pairs, corr(cases, events) AS correlation,
        sum(events) / sum(cases) AS adjusted_rate
    FROM paired GROUP BY locationId, outcome, delay_days
    HAVING pairs >= 14 AND count(DISTINCT cases) > 1 AND count(DISTINCT events) > 1
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY locationId, outcome) - 1e-9
)
SELECT * FROM (SELECT DISTINCT locationId, outcome FROM paired) LEFT JOIN (
    SELECT DISTINCT ON (locationId, outcome) * FROM near_best ORDER BY delay_days
) USING (locationId, outcome)
