-- uses: clean_bars
SELECT *,
    turnover / sum(turnover) OVER (PARTITION BY trade_date) AS turnover_share,
    sum(avg_daily_return) OVER (PARTITION BY sector ORDER BY trade_date) AS cumulative_return,
    100 * (1 + cumulative_return) AS value_normalized
FROM (
    SELECT coalesce(sector, 'Unknown') AS sector, trade_date, count(*) AS active_stocks,
        avg(daily_return) AS avg_daily_return, sum(close_price * volume) AS turnover
    FROM clean_bars
    GROUP BY ALL
)
