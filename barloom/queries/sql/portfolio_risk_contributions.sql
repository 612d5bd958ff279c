-- uses: latest_closes, recent_returns
WITH held AS (
    SELECT portfolio_id, symbol, sum(shares * latest_close) AS market_value
    FROM portfolio_holdings LEFT JOIN latest_closes USING (symbol)
    WHERE shares > 0
    GROUP BY ALL
), gains AS (
    SELECT *, market_value * r AS gain,
        sum(market_value * r) OVER (PARTITION BY portfolio_id, trade_date) AS total
    FROM held LEFT JOIN recent_returns USING (symbol)
)
SELECT portfolio_id, symbol, market_value,
    coalesce(
        sqrt(252) * covar_samp(gain, total) / nullif(stddev_samp(total), 0), 0 * market_value
    ) AS risk_contribution,
    covar_samp(gain, total) / nullif(var_samp(total), 0) AS risk_share
FROM gains
GROUP BY portfolio_id, symbol, market_value
