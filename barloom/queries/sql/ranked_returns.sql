-- uses: risk_metrics
SELECT *,
    row_number() OVER (
        ORDER BY round(annualized_return, 9) DESC NULLS LAST,
            symbol, company_name NULLS FIRST, sector NULLS FIRST
    )::INT AS place
FROM risk_metrics
