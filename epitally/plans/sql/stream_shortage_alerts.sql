-- uses: stock_levels
-- The movements of one shortage share the next step at which stock is not negative.
WITH recoveries AS (
    SELECT *, min(step) FILTER (level >= 0) OVER later AS closing_step,
        min("timestamp") FILTER (level >= 0) OVER later AS closed_at
    FROM stock_levels
    WINDOW later AS (PARTITION BY name ORDER BY step DESC)
)
SELECT name, arg_min("partition", step) AS "partition", arg_min("offset", step) AS "offset",
    min("timestamp") AS opened_at, closed_at, min(level) AS lowest_stock
FROM recoveries
WHERE level < 0
GROUP BY name, closing_step, closed_at
