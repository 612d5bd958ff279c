SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)::INT AS recency
FROM (SELECT DISTINCT * FROM raw_bars)
QUALIFY recency <= 100
