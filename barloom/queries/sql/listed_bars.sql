SELECT * FROM raw_bars WHERE symbol IN (SELECT symbol FROM symbol_universe)
