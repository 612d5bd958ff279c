-- uses: clean_bars, known_returns
WITH peers AS (
    SELECT * FROM known_returns
    JOIN (
        SELECT symbol, last(industry ORDER BY trade_date) AS industry FROM clean_bars GROUP BY symbol
    ) USING (symbol)
    WHERE industry <> 'Unknown'
)
SELECT industry, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS sessions,
    covar_samp(a.r, b.r) AS covariance, corr(a.r, b.r) AS correlation
FROM peers a JOIN peers b USING (industry, trade_date)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 50 AND max(a.r) > min(a.r) AND max(b.r) > min(b.r)
