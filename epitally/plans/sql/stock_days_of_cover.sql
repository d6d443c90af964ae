-- uses: named_lines
SELECT *, CASE WHEN used_14d > 0 THEN 14 * greatest(stock, 0) / used_14d END AS days_of_cover
FROM (
    SELECT name, sum(stock)::BIGINT AS stock,
        sum(if(day > (SELECT max(day) - 14 FROM named_lines), -consumed, 0))::BIGINT AS used_14d
    FROM named_lines GROUP BY name
)
