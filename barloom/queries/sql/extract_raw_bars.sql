-- uses: validate_responses, response_entries
SELECT trade_date, open_price, high_price, low_price, close_price, volume, e.symbol,
    if(m.symbol IS NULL, e.symbol, m.company_name) AS company_name,
    if(m.symbol IS NULL, 'Unknown', m.sector) AS sector,
    if(m.symbol IS NULL, 'Unknown', m.industry) AS industry
FROM response_entries e LEFT JOIN symbol_metadata m ON m.symbol = e.symbol
WHERE e.symbol IN (SELECT symbol FROM symbol_universe)
    AND response_id IN (
        SELECT min(response_id) FROM validate_responses WHERE status = 'ok' GROUP BY symbol
    )
