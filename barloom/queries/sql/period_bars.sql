-- uses: clean_bars
WITH periods AS (
    SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start,
        arg_min(open_price, trade_date) FILTER (open_price > 0) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, trade_date) AS close_price,
        sum(volume)::BIGINT AS volume, count(*) AS sessions
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM clean_bars)
    GROUP BY ALL
)
SELECT *, close_price / lag(close_price) OVER w - 1 AS change_pct
FROM periods
WINDOW w AS (PARTITION BY symbol, grain ORDER BY period_start)
