-- uses: merged_bars as raw_bars, technical_dataset, custom_indicators
SELECT symbol, trade_date, c.close_price, c.ma_20, rsi,
    band_upper, band_lower, true_range, avg_true_range_14, on_balance_volume
FROM custom_indicators c JOIN technical_dataset USING (symbol, trade_date)
