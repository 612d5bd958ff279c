SELECT count(*) AS total_records,
    (SELECT count(DISTINCT symbol) FROM symbol_universe) AS symbols_expected,
    count(DISTINCT symbol) FILTER (listed) AS symbols_loaded,
    count(DISTINCT symbol) FILTER (NOT listed) AS symbols_unexpected,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (SELECT *, symbol IN (SELECT symbol FROM symbol_universe) AS listed FROM raw_bars)
