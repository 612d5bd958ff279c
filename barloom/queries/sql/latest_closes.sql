-- uses: clean_bars
SELECT symbol, arg_max(close_price, trade_date) AS latest_close FROM clean_bars GROUP BY symbol
