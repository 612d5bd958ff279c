-- uses: known_returns
SELECT symbol, trade_year, count(*) AS sessions, sum(part) AS contribution,
    sum(sum(part)) OVER (PARTITION BY trade_year) AS portfolio_return,
    sum(sum(part)) OVER (PARTITION BY symbol ORDER BY trade_year) AS cumulative_contribution
FROM (
    SELECT symbol, year(trade_date)::INT AS trade_year,
        r / count(*) OVER (PARTITION BY trade_date) AS part
    FROM known_returns
)
GROUP BY symbol, trade_year
