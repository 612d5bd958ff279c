SELECT DISTINCT
    trade_date, open_price, high_price, low_price, close_price, trunc(volume)::BIGINT AS volume,
    symbol, company_name, sector, industry,
    (close_price - open_price) / nullif(open_price, 0) AS daily_return,
    high_price - low_price AS price_range,
    (high_price - low_price) / nullif(open_price, 0) AS price_range_pct
FROM raw_bars
WHERE close_price > 0 AND volume > 0
