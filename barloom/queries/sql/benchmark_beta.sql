-- uses: paired_returns
SELECT symbol, count(*) AS sessions,
    if(max(m) > min(m), covar_samp(r, m) / var_samp(m), NULL) AS beta,
    252 * (avg(r) - beta * avg(m)) AS annualized_alpha,
    if(max(m) > min(m) AND max(r) > min(r), corr(r, m), NULL) AS correlation,
    sqrt(252) * stddev_samp(r - m) AS tracking_error
FROM paired_returns
GROUP BY symbol
HAVING count(*) >= 20
