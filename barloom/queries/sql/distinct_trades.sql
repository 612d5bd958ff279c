SELECT DISTINCT * FROM trade_ticks WHERE price > 0 AND shares > 0
