-- uses: named_lines
WITH ranges AS (
    SELECT name, "partition", "offset", "timestamp", category, stock > 0 AS is_lot,
        sum(abs(stock)) OVER (
            PARTITION BY name, stock > 0 ORDER BY "timestamp", "partition", "offset"
        ) AS upto,
        upto - abs(stock) AS since
    FROM named_lines WHERE stock <> 0
), sides AS (
    -- An endless range without a movement follows each side's last, and takes the other's rest.
    SELECT * FROM ranges
    UNION ALL BY NAME
    SELECT name, side AS is_lot, coalesce(max(upto) FILTER (is_lot = side), 0) AS since,
        9223372036854775807 AS upto
    FROM ranges, (VALUES (true), (false)) AS both_sides(side) GROUP BY name, side
)
SELECT lot.name, lot."partition" AS lot_partition, lot."offset" AS lot_offset,
    lot.category AS lot_category, issue."partition" AS issue_partition,
    issue."offset" AS issue_offset,
    (least(lot.upto, issue.upto) - greatest(lot.since, issue.since))::BIGINT AS units,
    epoch_us(issue."timestamp") - epoch_us(lot."timestamp") AS held_us
FROM sides lot JOIN sides issue
    ON lot.name = issue.name AND lot.since < issue.upto AND issue.since < lot.upto
WHERE lot.is_lot AND NOT issue.is_lot AND coalesce(lot."offset", issue."offset") IS NOT NULL
