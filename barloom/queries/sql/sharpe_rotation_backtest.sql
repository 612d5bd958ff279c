-- uses: clean_bars, known_returns
WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n,
        sum(r) AS earning, if(max(r) > min(r), sqrt(252) * avg(r) / stddev_samp(r), 0) AS sharpe
    FROM known_returns
    GROUP BY ALL
), members AS (
    SELECT symbol, (m.month_start + INTERVAL 1 MONTH)::DATE AS month_start,
        5 * (row_number() OVER (w ORDER BY round(sharpe, 9) DESC, symbol) - 1) // count(*) OVER w
            AS fifth
    FROM months m
    WHERE n >= 10
    WINDOW w AS (PARTITION BY m.month_start)
)
SELECT month_start, (fifth + 1)::INT AS quintile, count(*) AS stocks,
    avg(coalesce(earning, 0)) AS month_return,
    sum(month_return) OVER (PARTITION BY fifth ORDER BY month_start) AS cumulative_return
FROM members LEFT JOIN months USING (symbol, month_start)
WHERE month_start <= (SELECT max(trade_date) FROM clean_bars)
GROUP BY month_start, fifth
