-- uses: named_lines
SELECT *, CASE WHEN purchased + allocated + donated > 0
    THEN donated / (purchased + allocated + donated) END AS donated_share
FROM (
    SELECT if(contains(name, '/'), split_part(name, '/', -1), '') AS unit, week_start,
        sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
        sum(donated)::BIGINT AS donated, count(DISTINCT name) AS item_count
    FROM named_lines WHERE category IN ('采购', '下拨', '捐赠') GROUP BY ALL
)
