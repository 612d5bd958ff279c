-- uses: portfolio_performance
SELECT row_number() OVER (ORDER BY trade_date DESC)::INT AS place,
    trade_date, avg_portfolio_price, avg_daily_return, portfolio_volatility, avg_rsi
FROM portfolio_performance
QUALIFY place <= 5
