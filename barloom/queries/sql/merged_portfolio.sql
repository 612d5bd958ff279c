-- uses: merged_bars as raw_bars, portfolio_performance
SELECT * FROM portfolio_performance
