-- uses: named_lines
SELECT name, "timestamp", "partition", "offset", stock AS change,
    row_number() OVER sent AS step, (sum(stock) OVER sent)::BIGINT AS level
FROM named_lines
WINDOW sent AS (PARTITION BY name ORDER BY "timestamp", "partition", "offset")
