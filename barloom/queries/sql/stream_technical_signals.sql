-- uses: merged_bars as raw_bars, technical_dataset
SELECT symbol, trade_date, close_price, ma_5, ma_20, ma_50, volatility_20d, rsi,
    ma_signal, rsi_signal, trend_signal
FROM technical_dataset SEMI JOIN bar_updates USING (symbol, trade_date)
