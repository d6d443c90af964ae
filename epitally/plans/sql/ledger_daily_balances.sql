-- uses: named_lines
WITH flows AS (
    SELECT name, day AS stock_date, sum(purchased + allocated + donated) AS came,
        sum(-consumed - demanded) AS went
    FROM named_lines GROUP BY ALL
), calendar AS (
    SELECT name, unnest(generate_series(
        min(stock_date), (SELECT max(stock_date) FROM flows), INTERVAL 1 DAY
    ))::DATE AS stock_date
    FROM flows GROUP BY name
), days AS (
    SELECT name, stock_date, coalesce(came, 0)::BIGINT AS inflow,
        coalesce(went, 0)::BIGINT AS outflow,
        (sum(came - went) OVER (PARTITION BY name ORDER BY stock_date))::BIGINT AS closing
    FROM calendar LEFT JOIN flows USING (name, stock_date)
)
SELECT name, stock_date, closing - inflow + outflow AS opening, inflow, outflow, closing FROM days
