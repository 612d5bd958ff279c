-- uses: newest_updates as raw_bars, clean_bars
SELECT c.*, update_id
FROM clean_bars c JOIN raw_bars u ON u.symbol = c.symbol AND u.trade_date = c.trade_date
