-- uses: annual_company_shares
SELECT * EXCLUDE (place) FROM annual_company_shares WHERE seller_group IN ('Veltrana', 'Ombrizé', 'Quirambo', 'Tazulia')
