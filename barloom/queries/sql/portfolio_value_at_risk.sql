-- uses: latest_closes, known_returns
WITH lots AS (
    SELECT portfolio_id, symbol, shares * latest_close AS worth,
        sum(worth) OVER (PARTITION BY portfolio_id) AS total
    FROM portfolio_holdings JOIN latest_closes USING (symbol)
    WHERE shares > 0
), losses AS (
    SELECT portfolio_id, max(total) AS total, -sum(worth * r) AS loss,
        count(*) OVER (PARTITION BY portfolio_id) AS scenarios,
        row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC) AS place
    FROM lots JOIN known_returns USING (symbol)
    GROUP BY portfolio_id, trade_date
)
SELECT portfolio_id, confidence, max(total) AS market_value, scenarios,
    min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT *, unnest([95, 99]) AS confidence FROM losses)
WHERE 100 * (place - 1) < scenarios * (100 - confidence)
GROUP BY ALL
