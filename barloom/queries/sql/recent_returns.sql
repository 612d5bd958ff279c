-- uses: clean_bars
WITH dates AS (
    SELECT DISTINCT trade_date FROM clean_bars ORDER BY trade_date DESC LIMIT 252
), grid AS (
    SELECT symbol, unnest((SELECT list(trade_date) FROM dates)) AS trade_date
    FROM (SELECT DISTINCT symbol FROM clean_bars)
)
SELECT symbol, trade_date, coalesce(daily_return, 0) AS r
FROM grid LEFT JOIN clean_bars USING (symbol, trade_date)
