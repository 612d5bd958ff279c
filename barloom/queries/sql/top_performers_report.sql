-- uses: ranked_returns
SELECT place, symbol, company_name, round(100 * annualized_return, 1) AS annualized_return_pct
FROM ranked_returns
WHERE place <= 3 AND annualized_return IS NOT NULL
