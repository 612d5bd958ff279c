SELECT * FROM bar_updates
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, update_id DESC
) = 1
