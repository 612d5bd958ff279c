-- uses: compact_bars as raw_bars, risk_metrics
SELECT * FROM risk_metrics
