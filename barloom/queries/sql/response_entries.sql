WITH answers AS (
    SELECT response_id, symbol, if(json_valid(body), body, NULL)::JSON -> '$.daily' AS daily
    FROM provider_responses
), pairs AS (
    SELECT response_id, symbol,
        unnest(map_entries(if(json_type(daily) = 'OBJECT', daily, NULL)::MAP(VARCHAR, JSON))) AS e
    FROM answers
), texts AS (
    SELECT response_id, symbol, e.key AS day, json_keys(e.value) AS fields,
        [
            if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)'), TRY_CAST(text AS DOUBLE), NULL)
            FOR text IN json_extract_string(
                e.value, ['/1. open', '/2. high', '/3. low', '/4. close', '/5. volume']
            )
        ] AS numbers
    FROM pairs
)
SELECT response_id, symbol, fields,
    if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), TRY_CAST(day AS DATE), NULL) AS trade_date,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
    numbers[4] AS close_price, numbers[5] AS volume
FROM texts
