-- uses: last_landed_bars as raw_bars, control_totals
SELECT * FROM control_totals
