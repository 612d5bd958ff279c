-- uses: newest_updates
SELECT DISTINCT * FROM raw_bars ANTI JOIN newest_updates USING (symbol, trade_date)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) FROM newest_updates
