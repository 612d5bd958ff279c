-- uses: paired_returns
SELECT symbol, trade_date,
    CASE WHEN max(m) OVER w > min(m) OVER w AND max(r) OVER w > min(r) OVER w
        THEN corr(r, m) OVER w END AS correlation,
    CASE WHEN max(m) OVER w > min(m) OVER w
        THEN covar_samp(r, m) OVER w / var_samp(m) OVER w END AS beta
FROM paired_returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
QUALIFY count(*) OVER w = 50
