-- uses: technical_dataset
SELECT symbol, trade_date, sector,
    unnest(['ma_signal', 'rsi_signal', 'trend_signal']) AS signal_kind,
    unnest([ma_signal, rsi_signal, trend_signal]) AS signal_value
FROM technical_dataset
