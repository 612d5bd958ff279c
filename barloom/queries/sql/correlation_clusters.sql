-- uses: clean_bars, industry_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer
    FROM industry_correlations
    WHERE correlation >= 0.7
), reach (symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM clean_bars
    UNION
    SELECT r.symbol, l.peer FROM reach r JOIN links l ON l.symbol = r.reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS links
FROM reach r
GROUP BY symbol
