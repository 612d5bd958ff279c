-- uses: clean_bars
WITH years AS (
    SELECT symbol, year(trade_date)::INT AS trade_year,
        arg_max(coalesce(sector, 'Unknown'), trade_date) AS sector,
        252 * avg(daily_return) AS annualized_return,
        sqrt(252) * stddev_samp(daily_return) AS annualized_volatility,
        if(max(daily_return) > min(daily_return), annualized_return / annualized_volatility, 0)
            AS sharpe_ratio
    FROM clean_bars
    GROUP BY symbol, trade_year
    HAVING count(daily_return) >= 20
), placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY trade_year ORDER BY round(sharpe_ratio, 9) DESC, symbol)
            AS market_place,
        row_number() OVER (
            PARTITION BY trade_year, sector ORDER BY round(sharpe_ratio, 9) DESC, symbol
        ) AS sector_place
    FROM years
)
SELECT a.*, b.market_place AS previous_market_place
FROM placed a LEFT JOIN placed b ON b.symbol = a.symbol AND b.trade_year = a.trade_year - 1
