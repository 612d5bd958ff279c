SELECT DISTINCT * FROM stock_splits WHERE split_ratio > 0
