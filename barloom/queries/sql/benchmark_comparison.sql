-- uses: paired_returns
SELECT *,
    100 * (1 + sum(portfolio_return) OVER w) AS portfolio_value,
    100 * (1 + sum(benchmark_return) OVER w) AS benchmark_value,
    sqrt(252) * stddev_samp(excess_return) OVER (w ROWS 19 PRECEDING) AS tracking_error_20d
FROM (
    SELECT trade_date, avg(r) AS portfolio_return, m AS benchmark_return, avg(r) - m AS excess_return
    FROM paired_returns
    GROUP BY trade_date, m
)
WINDOW w AS (ORDER BY trade_date)
