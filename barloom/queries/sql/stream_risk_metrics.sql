-- uses: risk_metrics
SELECT * FROM risk_metrics
