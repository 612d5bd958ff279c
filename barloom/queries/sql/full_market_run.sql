-- uses: extract_raw_bars as raw_bars, control_totals
SELECT * FROM control_totals
UNION ALL
SELECT 'raw_stock_data', count(*), min(trade_date), max(trade_date), sum(close_price) FROM raw_bars
