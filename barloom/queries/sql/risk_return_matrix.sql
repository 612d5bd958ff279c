-- uses: risk_metrics
SELECT coalesce(s, '(all)') AS sector, coalesce(r, '(all)') AS risk_category,
    coalesce(p, '(all)') AS performance_category,
    count(*) AS stocks,
    avg(annualized_return) AS avg_annualized_return,
    avg(annualized_volatility) AS avg_annualized_volatility,
    median(sharpe_ratio) AS median_sharpe_ratio,
    first(symbol ORDER BY round(sharpe_ratio, 9) DESC, symbol) AS best_symbol
FROM (
    SELECT *, coalesce(sector, 'Unknown') AS s, risk_category AS r, performance_category AS p
    FROM risk_metrics
)
GROUP BY CUBE (s, r, p)
HAVING count(*) > 0
