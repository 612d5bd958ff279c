-- uses: stock_overview, price_chart_points, rsi_heatmap, trend_streaks
-- uses: signal_distribution, market_breadth, sector_performance, risk_return_matrix
SELECT 'stock_overview' AS dataset, count(*) AS row_count FROM stock_overview
UNION ALL SELECT 'price_chart_points', count(*) FROM price_chart_points
UNION ALL SELECT 'rsi_heatmap', count(*) FROM rsi_heatmap
UNION ALL SELECT 'trend_streaks', count(*) FROM trend_streaks
UNION ALL SELECT 'signal_distribution', count(*) FROM signal_distribution
UNION ALL SELECT 'market_breadth', count(*) FROM market_breadth
UNION ALL SELECT 'sector_performance', count(*) FROM sector_performance
UNION ALL SELECT 'risk_return_matrix', count(*) FROM risk_return_matrix
