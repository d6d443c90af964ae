-- uses: named_lines
SELECT name,
    sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
    sum(donated)::BIGINT AS donated, sum(consumed)::BIGINT AS consumed,
    sum(demanded)::BIGINT AS demanded, sum(stock)::BIGINT AS stock,
    count(*) AS movements, sum(copies - 1)::BIGINT AS retries
FROM (
    SELECT "timestamp", value, name, purchased, allocated, donated, consumed, demanded, stock,
        count(*) AS copies
    FROM named_lines GROUP BY ALL
)
GROUP BY name
