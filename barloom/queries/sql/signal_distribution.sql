-- uses: signal_labels
SELECT *, bars / sum(bars) OVER (PARTITION BY sector, trade_year, signal_kind) AS bar_share
FROM (
    SELECT coalesce(sector, 'Unknown') AS sector, year(trade_date)::INT AS trade_year,
        signal_kind, signal_value, count(*) AS bars, count(DISTINCT symbol) AS symbols
    FROM signal_labels
    GROUP BY ALL
)
