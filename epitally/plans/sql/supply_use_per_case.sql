-- uses: named_lines, province_daily_series
WITH used AS (
    SELECT name, week_start, sum("count")::BIGINT AS used
    FROM named_lines WHERE category = '消耗' GROUP BY ALL
), cases AS (
    SELECT date_trunc('week', stat_date)::DATE AS week_start,
        sum(confirmedIncr)::BIGINT AS new_cases
    FROM province_daily_series GROUP BY ALL
)
SELECT name, week_start, used, new_cases,
    CASE WHEN new_cases > 0 THEN used / new_cases END AS used_per_case
FROM used LEFT JOIN cases USING (week_start)
