-- uses: control_values
SELECT dataset, coalesce(year(trade_date), 0)::INT AS trade_year, count(*) AS row_count,
    sum(control) AS check_total
FROM control_values
GROUP BY ALL
