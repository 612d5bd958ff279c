-- uses: known_returns
WITH tests AS (
    SELECT *, list_sort(list(r) OVER w)[3] AS loss_limit, loss_limit - r > 1e-12 AS is_breach
    FROM known_returns
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 252
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(*) AS tested,
    count(*) FILTER (is_breach) AS breaches, breaches / tested AS breach_rate,
    -avg(loss_limit) AS avg_value_at_risk, max(loss_limit - r) FILTER (is_breach) AS worst_excess
FROM tests
GROUP BY symbol, trade_year
