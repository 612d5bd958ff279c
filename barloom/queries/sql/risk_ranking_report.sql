-- uses: ranked_returns
SELECT place, symbol, annualized_return, annualized_volatility, sharpe_ratio, risk_category
FROM ranked_returns
WHERE place <= 10
