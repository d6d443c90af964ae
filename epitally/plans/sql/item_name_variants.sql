-- uses: named_lines
WITH spellings AS (
    SELECT name, count(*) AS movements, sum(stock) AS stock FROM named_lines GROUP BY name
), narrowed AS (
    SELECT *, list_transform(string_split(name, ''), lambda c: CASE
        WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
        WHEN unicode(c) = 12288 THEN ' '
        ELSE c
    END) AS letters
    FROM spellings
), folded AS (
    SELECT *, trim(array_to_string(
        list_transform(letters, lambda c: if(c BETWEEN 'A' AND 'Z', lower(c), c)), ''
    ), ' ') AS item
    FROM narrowed
)
SELECT name,
    first_value(name) OVER (PARTITION BY item ORDER BY movements DESC, name) AS canonical_name,
    movements, (sum(stock) OVER (PARTITION BY item))::BIGINT AS merged_stock
FROM folded
