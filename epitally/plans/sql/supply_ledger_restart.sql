-- uses: named_lines
SELECT run_no, name,
    sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
    sum(donated)::BIGINT AS donated, sum(consumed)::BIGINT AS consumed,
    sum(demanded)::BIGINT AS demanded, sum(stock)::BIGINT AS stock
FROM (
    SELECT *, unnest(if("timestamp" < TIMESTAMP '2024-02-01', [1, 2], [2])) AS run_no
    FROM named_lines
)
GROUP BY run_no, name
