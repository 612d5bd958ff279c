-- uses: known_returns
SELECT s.*, b.r AS m
FROM known_returns s JOIN known_returns b ON b.trade_date = s.trade_date
WHERE b.symbol = 'MKTIDX' AND s.symbol <> 'MKTIDX'
