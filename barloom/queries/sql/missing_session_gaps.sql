-- uses: clean_bars
WITH spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM clean_bars
    GROUP BY symbol
), expected AS (
    SELECT symbol, session_date AS trade_date,
        row_number() OVER (PARTITION BY symbol ORDER BY session_date) AS n
    FROM spans JOIN trading_calendar ON session_date BETWEEN first_date AND last_date
), missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run
    FROM expected ANTI JOIN clean_bars USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
    count(*) AS missing_sessions, count(dropped) AS dropped_sessions
FROM missing
LEFT JOIN (SELECT DISTINCT symbol, trade_date, 1 AS dropped FROM raw_bars) USING (symbol, trade_date)
GROUP BY symbol, run
