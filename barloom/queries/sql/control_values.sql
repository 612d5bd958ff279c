-- uses: technical_dataset, portfolio_performance, risk_metrics, daily_market_summary
SELECT 'stock_technical_data' AS dataset, trade_date, rsi AS control FROM technical_dataset
UNION ALL
SELECT 'portfolio_performance', trade_date, portfolio_value_normalized FROM portfolio_performance
UNION ALL
SELECT 'risk_metrics', NULL, annualized_volatility FROM risk_metrics
UNION ALL
SELECT 'daily_market_summary', trade_date, buy_signals FROM daily_market_summary
