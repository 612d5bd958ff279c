-- uses: technical_dataset
SELECT row_number() OVER (ORDER BY trade_date DESC, symbol)::INT AS place,
    trade_date, symbol, close_price, ma_20, rsi, ma_signal, rsi_signal
FROM technical_dataset
QUALIFY place <= 5
