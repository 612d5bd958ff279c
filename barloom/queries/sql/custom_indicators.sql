-- uses: clean_bars
WITH ranged AS (
    SELECT *,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous,
        CASE WHEN price_range IS NOT NULL
            THEN greatest(price_range, abs(high_price - previous), abs(low_price - previous))
        END AS true_range
    FROM clean_bars
)
SELECT symbol, trade_date, close_price,
    avg(close_price) OVER (w ROWS 19 PRECEDING) AS ma_20,
    ma_20 + 2 * stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS band_upper,
    ma_20 - 2 * stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS band_lower,
    true_range,
    avg(true_range) OVER (w ROWS 13 PRECEDING) AS avg_true_range_14,
    sum(
        CASE WHEN close_price > previous THEN volume
             WHEN close_price < previous THEN -volume ELSE 0 END
    ) OVER w::BIGINT AS on_balance_volume
FROM ranged
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
