-- uses: split_adjusted_bars
SELECT b.* REPLACE (adj_close AS close_price)
FROM raw_bars b JOIN split_adjusted_bars USING (symbol, trade_date)
