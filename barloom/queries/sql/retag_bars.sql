SELECT DISTINCT trade_date, open_price, high_price, low_price, close_price, volume, symbol,
    tags[1] AS company_name, tags[2] AS sector, tags[3] AS industry,
    tags IS DISTINCT FROM [t.company_name, t.sector, t.industry] AS retagged
FROM (
    SELECT b.*,
        CASE WHEN m.symbol IS NULL THEN [b.symbol, 'Unknown', 'Unknown']
             ELSE [m.company_name, m.sector, m.industry] END AS tags
    FROM raw_bars b LEFT JOIN symbol_metadata m ON m.symbol = b.symbol
) t
