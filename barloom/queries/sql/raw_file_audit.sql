-- uses: classified_lines
SELECT file_name,
    count(*) AS total_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'header') AS header_lines,
    count(*) FILTER (outcome = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (outcome = 'bad_date') AS bad_date,
    count(*) FILTER (outcome = 'bad_symbol') AS bad_symbol,
    count(*) FILTER (outcome = 'bad_number') AS bad_number,
    count(*) FILTER (outcome = 'good') AS good_lines,
    arg_min(outcome, line_no) = 'header' AS starts_with_header
FROM classified_lines
GROUP BY file_name
