-- uses: split_adjusted_bars
WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM split_adjusted_bars)) AS trade_date
    FROM (SELECT DISTINCT symbol FROM split_adjusted_bars)
), prices AS (
    SELECT symbol, trade_date, adj_close AS price
    FROM grid ASOF JOIN split_adjusted_bars USING (symbol, trade_date)
), held AS (
    SELECT portfolio_id, trade_date, shares * price AS worth,
        trade_date = min(trade_date) OVER (PARTITION BY holding_id) AS is_entry
    FROM portfolio_holdings JOIN prices USING (symbol)
    WHERE shares > 0 AND trade_date >= coalesce(bought_on, trade_date)
), valued AS (
    SELECT portfolio_id, trade_date, sum(worth) AS market_value,
        sum(if(is_entry, worth, 0)) AS inflow,
        sum(worth) FILTER (NOT is_entry)
            / lag(sum(worth)) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS step
    FROM held
    GROUP BY portfolio_id, trade_date
)
SELECT portfolio_id, trade_date, market_value, inflow,
    100 * product(coalesce(step, 1)) OVER so_far AS growth_index,
    if(
        bool_or(inflow > 0 AND price IS NULL) OVER so_far,
        NULL,
        price * sum(inflow / price) OVER so_far
    ) AS benchmark_value
FROM valued LEFT JOIN (SELECT * FROM prices WHERE symbol = 'MKTIDX') USING (trade_date)
WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY trade_date)
