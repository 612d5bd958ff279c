-- uses: response_entries
WITH usable AS (
    SELECT response_id, symbol
    FROM response_entries
    WHERE symbol IN (
        'QALDO', 'QEBRI', 'QIMTA', 'QOSVE', 'QURVO', 'ZALPO', 'ZEMVI', 'ZIVTA', 'ZOKNE', 'ZUDVO'
    )
    GROUP BY ALL
    HAVING count(trade_date) = count(*) AND bool_or('4. close' IN fields)
), kept AS (
    SELECT symbol, trade_date, close_price
    FROM response_entries
    WHERE response_id IN (SELECT min(response_id) FROM usable GROUP BY symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 100
)
SELECT trade_date,
    max(close_price) FILTER (symbol = 'QALDO') AS qaldo,
    max(close_price) FILTER (symbol = 'QEBRI') AS qebri,
    max(close_price) FILTER (symbol = 'QIMTA') AS qimta,
    max(close_price) FILTER (symbol = 'QOSVE') AS qosve,
    max(close_price) FILTER (symbol = 'QURVO') AS qurvo,
    max(close_price) FILTER (symbol = 'ZALPO') AS zalpo,
    max(close_price) FILTER (symbol = 'ZEMVI') AS zemvi,
    max(close_price) FILTER (symbol = 'ZIVTA') AS zivta,
    max(close_price) FILTER (symbol = 'ZOKNE') AS zokne,
    max(close_price) FILTER (symbol = 'ZUDVO') AS zudvo
FROM kept
GROUP BY trade_date
