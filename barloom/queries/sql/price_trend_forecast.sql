-- uses: split_adjusted_bars
WITH points AS (
    SELECT symbol, trade_date, ln(adj_close) AS y,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS x
    FROM split_adjusted_bars
), lines AS (
    SELECT symbol, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, unnest([1, 5, 20]) AS horizon
    FROM points
    GROUP BY symbol
    HAVING count(*) >= 50
)
SELECT symbol, horizon, count(*) AS sessions, max(trade_date) AS last_date,
    252 * b AS annualized_trend, exp(a + b * (count(*) + horizon)) AS forecast_price,
    sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2)) AS residual_deviation
FROM points JOIN lines USING (symbol)
GROUP BY symbol, horizon, a, b
