-- uses: validate_responses, extract_raw_bars
WITH attempts AS (
    SELECT symbol, response_id,
        min(response_id) FILTER (status = 'ok') OVER (PARTITION BY symbol) AS loaded_id
    FROM validate_responses
), symbols AS (
    SELECT 'symbol' AS scope, u.symbol, 1::BIGINT AS symbols_expected,
        least(count(trade_date), 1) AS symbols_loaded,
        (
            SELECT count(*) FROM attempts a
            WHERE a.symbol = u.symbol AND (loaded_id IS NULL OR response_id < loaded_id)
        ) AS failed_attempts,
        count(trade_date) AS records, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM (SELECT DISTINCT symbol FROM symbol_universe) u LEFT JOIN extract_raw_bars USING (symbol)
    GROUP BY u.symbol
)
SELECT * FROM symbols
UNION ALL
SELECT 'total', '(all)', count(*), sum(symbols_loaded)::BIGINT, sum(failed_attempts)::BIGINT,
    sum(records)::BIGINT, min(first_date), max(last_date)
FROM symbols
