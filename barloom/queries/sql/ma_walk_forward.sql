-- uses: held_by_pair
WITH years AS (
    SELECT symbol, year(trade_date)::INTEGER AS trade_year, fast_period, slow_period,
        count(*) FILTER (held) AS sessions_held,
        coalesce(sum(daily_return) FILTER (held), 0) AS strategy_return
    FROM held_by_pair
    WHERE held IS NOT NULL
    GROUP BY ALL
), trained AS (
    SELECT y.*, sum(earlier.strategy_return) AS training_return
    FROM years y JOIN years earlier USING (symbol, fast_period, slow_period)
    WHERE earlier.trade_year < y.trade_year
    GROUP BY ALL
)
SELECT *, max(strategy_return) OVER (PARTITION BY symbol, trade_year) AS hindsight_return
FROM trained
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_year ORDER BY round(training_return, 9) DESC, fast_period, slow_period
) = 1
