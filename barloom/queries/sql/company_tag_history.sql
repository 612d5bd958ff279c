WITH runs AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS latest_date,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - row_number() OVER (
            PARTITION BY symbol, company_name, sector, industry ORDER BY trade_date
        ) AS run
    FROM (SELECT DISTINCT * FROM raw_bars)
)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY min(trade_date)))::BIGINT AS stretch_no,
    company_name, sector, industry, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) AS sessions, max(trade_date) = latest_date AS is_latest
FROM runs
GROUP BY symbol, company_name, sector, industry, run, latest_date
