-- uses: clean_bars
SELECT count(*) AS total_records, count(DISTINCT symbol) AS symbols,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM clean_bars
