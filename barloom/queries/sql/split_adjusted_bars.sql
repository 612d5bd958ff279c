-- uses: clean_bars, valid_splits
WITH factored AS (
    SELECT b.*, coalesce(product(split_ratio), 1) AS split_factor
    FROM (SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS last_date FROM clean_bars) b
    LEFT JOIN valid_splits s ON s.symbol = b.symbol AND ex_date > trade_date AND ex_date <= last_date
    GROUP BY ALL
)
SELECT symbol, trade_date, split_factor,
    open_price / split_factor AS adj_open, high_price / split_factor AS adj_high,
    low_price / split_factor AS adj_low, close_price / split_factor AS adj_close,
    volume * split_factor AS adj_volume,
    adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS adj_change_pct
FROM factored
