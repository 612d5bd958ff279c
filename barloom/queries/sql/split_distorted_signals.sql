-- uses: signal_labels, adjusted_signal_labels
SELECT symbol, trade_date, signal_kind, l.signal_value AS published, a.signal_value AS adjusted
FROM signal_labels l JOIN adjusted_signal_labels a USING (symbol, trade_date, signal_kind)
WHERE published != adjusted
