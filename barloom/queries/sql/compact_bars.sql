-- uses: extract_raw_bars
SELECT * FROM extract_raw_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 100
