-- uses: annual_company_shares
SELECT * FROM annual_company_shares WHERE place <= 10
