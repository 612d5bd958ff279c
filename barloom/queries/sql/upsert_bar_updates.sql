-- uses: merged_bars
SELECT m.*,
    CASE WHEN m.update_id IS NULL THEN 'kept'
         WHEN r.symbol IS NULL THEN 'inserted'
         WHEN (m.open_price, m.high_price, m.low_price, m.close_price, m.volume,
               m.company_name, m.sector, m.industry)
            IS NOT DISTINCT FROM
              (r.open_price, r.high_price, r.low_price, r.close_price, r.volume,
               r.company_name, r.sector, r.industry) THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM merged_bars m
LEFT JOIN (SELECT DISTINCT * FROM raw_bars) r ON r.symbol = m.symbol AND r.trade_date = m.trade_date
