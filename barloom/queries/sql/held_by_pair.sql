-- uses: clean_bars
WITH averages AS (
    SELECT symbol, trade_date, daily_return, span,
        avg(close_price) OVER (
            PARTITION BY symbol, span ORDER BY trade_date ROWS BETWEEN span PRECEDING AND 1 PRECEDING
        ) AS previous_average
    FROM (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS span FROM clean_bars)
)
SELECT symbol, trade_date, f.span AS fast_period, s.span AS slow_period, f.daily_return,
    f.previous_average - s.previous_average > 1e-9 AS held
FROM averages f JOIN averages s USING (symbol, trade_date)
WHERE f.span <= 20 AND s.span >= 20 AND f.span < s.span
