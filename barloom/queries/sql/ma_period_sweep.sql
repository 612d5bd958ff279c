-- uses: held_by_pair
SELECT symbol, fast_period, slow_period, count(*) FILTER (held) AS sessions_held,
    coalesce(sum(daily_return) FILTER (held), 0) AS strategy_return,
    row_number() OVER (
        PARTITION BY symbol ORDER BY round(strategy_return, 9) DESC, fast_period, slow_period
    ) = 1 AS is_best
FROM held_by_pair
GROUP BY symbol, fast_period, slow_period
