-- uses: validate_responses, response_entries
WITH chosen AS (
    SELECT * FROM validate_responses JOIN provider_responses USING (response_id, symbol)
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY if(status = 'ok', response_id, NULL), response_id DESC
    ) = 1
), fetched AS (
    SELECT symbol, trade_date, close_price,
        [open_price, high_price, low_price, close_price, volume] AS numbers
    FROM response_entries
    WHERE response_id IN (SELECT response_id FROM chosen WHERE status = 'ok')
), spans AS (
    SELECT symbol, status,
        min(trade_date) FILTER (output_size = 'compact' AND entries >= 100) AS expected_from,
        greatest(max(fetched_at)::DATE, max(trade_date)) AS expected_to
    FROM chosen LEFT JOIN fetched USING (symbol)
    GROUP BY symbol, status
), stored AS (
    SELECT DISTINCT symbol, trade_date, close_price,
        [open_price, high_price, low_price, close_price, volume] AS numbers
    FROM raw_bars JOIN spans USING (symbol)
    WHERE trade_date BETWEEN coalesce(expected_from, trade_date) AND expected_to
)
SELECT symbol, status, expected_from, expected_to,
    count(f.numbers) FILTER (f.numbers IS NOT DISTINCT FROM s.numbers) AS matching_bars,
    count(f.numbers) FILTER (s.numbers IS NOT NULL) - matching_bars AS differing_bars,
    count(f.numbers) FILTER (s.numbers IS NULL) AS missing_in_store,
    count(s.numbers) FILTER (f.numbers IS NULL) AS missing_at_provider,
    max(abs(f.close_price - s.close_price)) AS largest_close_gap
FROM fetched f FULL JOIN stored s USING (symbol, trade_date) RIGHT JOIN spans USING (symbol)
GROUP BY symbol, status, expected_from, expected_to
