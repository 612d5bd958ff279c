-- uses: response_entries
WITH contents AS (
    SELECT response_id, count(*) AS n, count(trade_date) AS dated,
        concat_ws(
            ',',
            if(bool_or('1. open' IN fields), NULL, 'Open'),
            if(bool_or('2. high' IN fields), NULL, 'High'),
            if(bool_or('3. low' IN fields), NULL, 'Low'),
            if(bool_or('4. close' IN fields), NULL, 'Close'),
            if(bool_or('5. volume' IN fields), NULL, 'Volume')
        ) AS absent
    FROM response_entries
    GROUP BY response_id
), documents AS (
    SELECT response_id, symbol, if(json_valid(body), body, NULL)::JSON AS document
    FROM provider_responses
)
SELECT response_id, symbol,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
         WHEN json_type(document, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'refused'
         WHEN n IS NULL THEN 'empty'
         WHEN absent <> '' THEN 'missing_columns'
         WHEN dated < n THEN 'bad_date' ELSE 'ok' END AS status,
    if(status IN ('unreadable', 'refused'), NULL, coalesce(n, 0)) AS entries,
    if(status = 'missing_columns', absent, NULL) AS missing_columns
FROM documents LEFT JOIN contents USING (response_id)
