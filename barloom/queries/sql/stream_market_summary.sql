-- uses: merged_bars as raw_bars, daily_market_summary
SELECT * FROM daily_market_summary
