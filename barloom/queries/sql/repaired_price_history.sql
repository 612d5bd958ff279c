-- uses: split_adjusted_bars
WITH judged AS (
    SELECT symbol, trade_date, adj_close, adj_volume,
        count(*) OVER around AS bars, adj_close / median(adj_close) OVER around AS ratio
    FROM split_adjusted_bars
    WINDOW around AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )
), sound AS (
    SELECT * FROM judged WHERE bars < 3 OR ratio BETWEEN 1 / 3 - 1e-9 AND 3 + 1e-9
), sessions AS (
    SELECT symbol, session_date AS trade_date
    FROM (SELECT symbol, min(trade_date) AS a, max(trade_date) AS z FROM sound GROUP BY symbol)
    JOIN trading_calendar ON session_date BETWEEN a AND z
)
SELECT s.symbol, s.trade_date,
    CASE WHEN p.trade_date = s.trade_date THEN 'observed'
         WHEN (s.symbol, s.trade_date) IN (SELECT (symbol, trade_date) FROM judged) THEN 'stray'
         WHEN (s.symbol, s.trade_date) IN (SELECT (symbol, trade_date) FROM raw_bars) THEN 'dropped'
         ELSE 'missing' END AS status,
    p.trade_date AS price_date,
    count(*) FILTER (s.trade_date > p.trade_date) OVER (
        PARTITION BY s.symbol, p.trade_date ORDER BY s.trade_date
    ) AS stale_sessions,
    adj_close, if(p.trade_date = s.trade_date, adj_volume, 0) AS adj_volume
FROM sessions s ASOF JOIN sound p ON p.symbol = s.symbol AND s.trade_date >= p.trade_date
