-- uses: named_lines
SELECT name, time_bucket(INTERVAL 5 SECONDS, "timestamp") AS interval_start, count(*) AS movements,
    (sum(sum(purchased)) OVER so_far)::BIGINT AS purchased,
    (sum(sum(allocated)) OVER so_far)::BIGINT AS allocated,
    (sum(sum(donated)) OVER so_far)::BIGINT AS donated,
    (sum(sum(consumed)) OVER so_far)::BIGINT AS consumed,
    (sum(sum(demanded)) OVER so_far)::BIGINT AS demanded,
    (sum(sum(stock)) OVER so_far)::BIGINT AS stock
FROM named_lines
GROUP BY name, interval_start
WINDOW so_far AS (PARTITION BY name ORDER BY interval_start)
