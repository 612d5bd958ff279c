-- uses: split_adjusted_bars
WITH valued AS (
    SELECT holding_id, portfolio_id, symbol, shares,
        max(trade_date) FILTER (trade_date <= bought_on) AS cost_date,
        shares * arg_max(adj_close, trade_date) FILTER (trade_date <= bought_on) AS cost_value,
        max(trade_date) AS price_date,
        shares * arg_max(adj_close, trade_date) AS market_value
    FROM portfolio_holdings LEFT JOIN split_adjusted_bars USING (symbol)
    WHERE shares > 0
    GROUP BY holding_id, portfolio_id, symbol, shares
)
SELECT *, market_value / cost_value - 1 AS gain_pct,
    market_value / sum(market_value) OVER (PARTITION BY portfolio_id) AS weight
FROM valued
