-- uses: known_returns
WITH held AS (
    SELECT DISTINCT portfolio_id, symbol, trade_date, r,
        date_trunc('month', trade_date)::DATE AS month_start
    FROM portfolio_holdings JOIN known_returns USING (symbol)
    WHERE shares > 0 AND (bought_on IS NULL OR bought_on < trade_date)
), daily AS (
    SELECT portfolio_id, month_start, trade_date, avg(r) AS r FROM held GROUP BY ALL
), members AS (
    SELECT portfolio_id, month_start, count(DISTINCT symbol) AS stocks FROM held GROUP BY ALL
)
SELECT portfolio_id, month_start, count(*) AS sessions, stocks, sum(r) AS month_return,
    sqrt(252) * stddev_samp(r) AS annualized_volatility,
    100 * (1 + sum(sum(r)) OVER (PARTITION BY portfolio_id ORDER BY month_start))
        AS value_normalized
FROM daily JOIN members USING (portfolio_id, month_start)
GROUP BY portfolio_id, month_start, stocks
