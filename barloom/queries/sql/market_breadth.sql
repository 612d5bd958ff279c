-- uses: technical_dataset
WITH marked AS (
    SELECT *,
        count(*) OVER w = 252 AND close_price > max(close_price) OVER w AS is_high,
        count(*) OVER w = 252 AND close_price < min(close_price) OVER w AS is_low
    FROM technical_dataset
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
)
SELECT trade_date,
    count(*) FILTER (price_change_1d > 0) AS advancers,
    count(*) FILTER (price_change_1d < 0) AS decliners,
    count(*) FILTER (price_change_1d = 0) AS unchanged,
    sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line,
    count(*) FILTER (is_high) AS new_highs,
    count(*) FILTER (is_low) AS new_lows,
    count(*) FILTER (trend_signal = 'UPTREND') / count(*) AS uptrend_share
FROM marked
GROUP BY trade_date
