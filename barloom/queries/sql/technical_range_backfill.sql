-- uses: technical_dataset
SELECT * FROM technical_dataset WHERE trade_date BETWEEN '2024-04-01' AND '2024-06-30'
