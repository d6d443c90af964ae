-- uses: ledger_lines
SELECT name,
    sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
    sum(donated)::BIGINT AS donated, sum(consumed)::BIGINT AS consumed,
    sum(demanded)::BIGINT AS demanded, sum(stock)::BIGINT AS stock
FROM ledger_lines
GROUP BY name
