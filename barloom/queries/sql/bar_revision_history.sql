WITH versions AS (
    SELECT * FROM bar_updates
    UNION BY NAME
    SELECT * FROM raw_bars SEMI JOIN bar_updates USING (symbol, trade_date)
), changes AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume] AS numbers
    FROM versions
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at NULLS FIRST, update_id
    )
)
SELECT symbol, trade_date, (row_number() OVER w)::INT AS version_no, update_id,
    open_price, high_price, low_price, close_price, volume,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at NULLS FIRST, update_id)
