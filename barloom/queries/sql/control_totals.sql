-- uses: control_values
WITH datasets(dataset) AS (
    VALUES ('stock_technical_data'), ('portfolio_performance'), ('risk_metrics'), ('daily_market_summary')
)
SELECT dataset, count(v.dataset) AS row_count, min(trade_date) AS first_date,
    max(trade_date) AS last_date, sum(control) AS check_total
FROM datasets LEFT JOIN control_values v USING (dataset)
GROUP BY dataset
