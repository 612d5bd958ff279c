-- uses: load_raw_csv
SELECT * EXCLUDE (file_name, line_no) FROM load_raw_csv
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC
) = 1
