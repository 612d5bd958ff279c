-- uses: clean_bars
WITH slotted AS (
    SELECT symbol, trade_date,
        (100 * (row_number() OVER w - 1) // count(*) OVER (PARTITION BY symbol))::INT AS slot,
        close_price, 100 * close_price / first(close_price) OVER w AS indexed_close
    FROM clean_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * FROM slotted
WINDOW w AS (PARTITION BY symbol, slot)
QUALIFY 1 IN (
    row_number() OVER (w ORDER BY trade_date),
    row_number() OVER (w ORDER BY trade_date DESC),
    row_number() OVER (w ORDER BY close_price, trade_date),
    row_number() OVER (w ORDER BY close_price DESC, trade_date)
)
