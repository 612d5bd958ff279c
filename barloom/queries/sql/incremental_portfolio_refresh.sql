-- uses: portfolio_performance, merged_portfolio
SELECT m.*, p.portfolio_value_normalized AS previous_value
FROM merged_portfolio m LEFT JOIN portfolio_performance p ON p.trade_date = m.trade_date
