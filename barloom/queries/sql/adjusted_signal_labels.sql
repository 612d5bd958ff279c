-- uses: bars_with_adjusted_close as raw_bars, signal_labels
SELECT * FROM signal_labels
