-- uses: named_lines
SELECT name, used, row_number() OVER ranked AS rank_no,
    sum(used) OVER ranked / sum(used) OVER () AS cumulative_share
FROM (SELECT name, sum(-consumed)::BIGINT AS used FROM named_lines GROUP BY name)
WHERE used > 0
WINDOW ranked AS (ORDER BY used DESC, name)
