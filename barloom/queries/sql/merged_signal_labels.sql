-- uses: merged_bars as raw_bars, signal_labels
SELECT * FROM signal_labels
