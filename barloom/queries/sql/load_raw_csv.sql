-- uses: classified_lines
SELECT file_name, line_no,
    TRY_CAST(fields[1] AS DATE) AS trade_date,
    TRY_CAST(fields[2] AS DOUBLE) AS open_price,
    TRY_CAST(fields[3] AS DOUBLE) AS high_price,
    TRY_CAST(fields[4] AS DOUBLE) AS low_price,
    TRY_CAST(fields[5] AS DOUBLE) AS close_price,
    TRY_CAST(fields[6] AS DOUBLE) AS volume,
    fields[7] AS symbol,
    nullif(fields[8], '') AS company_name,
    nullif(fields[9], '') AS sector,
    nullif(fields[10], '') AS industry
FROM classified_lines
WHERE outcome = 'good'
