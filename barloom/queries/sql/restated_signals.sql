-- uses: signal_labels, merged_signal_labels
SELECT symbol, trade_date, signal_kind, l.signal_value AS published, m.signal_value AS restated
FROM signal_labels l LEFT JOIN merged_signal_labels m USING (symbol, trade_date, signal_kind)
WHERE published IS DISTINCT FROM restated
