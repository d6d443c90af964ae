-- uses: named_lines
SELECT name, time_bucket(INTERVAL 6 HOURS, "timestamp") - to_hours(back) AS window_start,
    count(*) AS movements,
    sum(purchased + allocated + donated)::BIGINT AS inflow,
    sum(-consumed - demanded)::BIGINT AS outflow
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM named_lines)
GROUP BY ALL
