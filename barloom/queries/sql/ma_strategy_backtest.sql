-- uses: technical_dataset
WITH holding AS (
    SELECT t.symbol, coalesce(t.daily_return, 0) AS r, coalesce(s.ma_signal = 'BUY', false) AS held,
        lag(held) OVER (PARTITION BY t.symbol ORDER BY t.trade_date) AS was_held,
        if(held, r, 0) AS earning
    FROM technical_dataset t
    ASOF LEFT JOIN (FROM technical_dataset WHERE ma_signal <> 'HOLD') s
        ON s.symbol = t.symbol AND s.trade_date < t.trade_date
)
SELECT symbol, count(*) AS sessions, count(*) FILTER (held) AS sessions_held,
    count(*) FILTER (held AND NOT was_held) AS entries,
    sum(earning) AS strategy_return, sum(r) AS always_held_return,
    if(max(earning) > min(earning), sqrt(252) * avg(earning) / stddev_samp(earning), 0)
        AS sharpe_ratio
FROM holding
GROUP BY symbol
