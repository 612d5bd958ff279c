-- uses: clean_bars, signal_labels
WITH numbered AS (
    SELECT symbol, trade_date, close_price,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM clean_bars
), outcomes AS (
    SELECT a.symbol, a.trade_date, horizon, b.close_price > a.close_price AS rose,
        b.close_price / a.close_price - 1 AS forward_return,
        avg(forward_return) OVER (PARTITION BY horizon) AS overall
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM numbered) a
    JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + horizon
)
SELECT signal_kind, signal_value, horizon, count(*) AS observations,
    avg(forward_return) AS avg_forward_return, stddev_samp(forward_return) AS forward_volatility,
    avg(rose::INT) AS share_up, avg(forward_return) - max(overall) AS edge
FROM outcomes JOIN signal_labels USING (symbol, trade_date)
GROUP BY ALL
