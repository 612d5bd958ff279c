WITH latest AS (
    SELECT DISTINCT trade_date FROM raw_bars ORDER BY trade_date DESC LIMIT 100
), on_axis AS (
    SELECT symbol, map(list(trade_date), list(close_price)) AS by_date,
        count(close_price)::INT AS filled,
        (SELECT list(trade_date ORDER BY trade_date) FROM latest) AS axis
    FROM (SELECT DISTINCT symbol, trade_date, close_price FROM raw_bars NATURAL JOIN latest)
    GROUP BY symbol
)
SELECT symbol, axis[1] AS axis_start, axis[-1] AS axis_end,
    [by_date[d] FOR d IN axis] AS closes, filled
FROM on_axis
