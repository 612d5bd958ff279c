-- uses: split_adjusted_bars
WITH moves AS (
    SELECT *,
        if(adj_open > 0, adj_open, NULL)
            / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS overnight
    FROM split_adjusted_bars
), measures AS (
    SELECT symbol, count(*) AS sessions,
        arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) AS multiple,
        avg(overnight) AS mean_overnight,
        avg(adj_change_pct) AS mean,
        stddev_samp(adj_change_pct) * (count(DISTINCT adj_change_pct) > 1)::INT AS spread,
        sqrt(avg(if(adj_change_pct >= 0, 0, adj_change_pct ** 2))) AS downside
    FROM moves
    GROUP BY symbol
)
SELECT symbol, sessions, multiple - 1 AS total_return,
    252 * ln(multiple) / nullif(sessions - 1, 0) AS annualized_log_growth,
    252 * mean_overnight AS overnight_return,
    sqrt(252) * spread AS annualized_volatility,
    if(spread > 0, sqrt(252) * mean / spread, 0) AS sharpe_ratio,
    if(downside > 1e-9, sqrt(252) * mean / downside, NULL) AS sortino_ratio
FROM measures
