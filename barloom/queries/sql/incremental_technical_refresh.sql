-- uses: merged_bars as raw_bars, technical_dataset
SELECT * FROM technical_dataset t
WHERE trade_date >= (SELECT min(u.trade_date) FROM bar_updates u WHERE u.symbol = t.symbol)
