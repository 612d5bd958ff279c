-- uses: extract_raw_bars
SELECT * FROM extract_raw_bars
