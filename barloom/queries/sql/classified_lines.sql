WITH split AS (
    SELECT *,
        [
            if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM raw_csv_lines
)
SELECT *,
    CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
         WHEN line_text = 'Date,Open,High,Low,Close,Volume,Symbol,Company_Name,Sector,Industry'
            THEN 'header'
         WHEN len(fields) <> 10 THEN 'bad_field_count'
         WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
            OR TRY_CAST(fields[1] AS DATE) IS NULL THEN 'bad_date'
         WHEN fields[7] = '' THEN 'bad_symbol'
         WHEN NOT list_bool_and(
            [regexp_full_match(f, '([+-]?(\d+\.?\d*|\.\d+))?') FOR f IN fields[2:6]]
         ) THEN 'bad_number'
         ELSE 'good' END AS outcome
FROM split
