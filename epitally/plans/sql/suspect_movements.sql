-- uses: named_lines
SELECT "partition", "offset", name, "count",
    exp(coalesce(avg(log_size) OVER item, avg(log_size) OVER unit, avg(log_size) OVER kind))
        AS typical
FROM (SELECT *, ln(abs("count"::BIGINT)) AS log_size FROM named_lines WHERE "count" <> 0)
WINDOW item AS (
    PARTITION BY name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
), unit AS (
    PARTITION BY if(contains(name, '/'), split_part(name, '/', -1), '')
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
), kind AS (
    PARTITION BY category
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY abs("count"::BIGINT) > pow(10, 1.5) * typical
