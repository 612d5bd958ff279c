-- uses: clean_bars
WITH counted AS (
    SELECT symbol,
        count(*) AS raw_rows,
        count(*) - count(DISTINCT trade_date) AS repeated_rows,
        count(DISTINCT trade_date) FILTER (coalesce(close_price, 0) <= 0) AS bad_close,
        count(DISTINCT trade_date) FILTER (close_price > 0 AND coalesce(volume, 0) <= 0)
            AS bad_volume
    FROM raw_bars
    GROUP BY symbol
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, close_price ORDER BY trade_date) AS run
    FROM clean_bars
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, close_price, run) AS run_length FROM runs
)
SELECT counted.*,
    count(trade_date) AS kept_rows,
    count(trade_date) - count(daily_return) AS no_return,
    count(trade_date) FILTER (
        price_range IS NULL OR close_price > high_price OR close_price < low_price
    ) AS range_faults,
    coalesce(max(run_length), 0) AS longest_flat_run
FROM counted LEFT JOIN kept ON kept.symbol = counted.symbol
GROUP BY ALL
