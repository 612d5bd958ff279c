-- uses: clean_bars, valid_splits
WITH jumps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER w AS previous_date,
        close_price / lag(close_price) OVER w AS price_ratio
    FROM clean_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY price_ratio NOT BETWEEN 0.7 - 1e-9 AND 1.4 + 1e-9
), explained AS (
    SELECT j.*, product(split_ratio) AS split_ratio
    FROM jumps j
    LEFT JOIN valid_splits s
        ON s.symbol = j.symbol AND ex_date > previous_date AND ex_date <= trade_date
    GROUP BY ALL
)
SELECT *,
    if(price_ratio * split_ratio BETWEEN 0.7 - 1e-9 AND 1.4 + 1e-9, 'split', 'unexplained')
        AS verdict
FROM explained
