-- uses: positive_balances
WITH companies AS (
    SELECT year, state, product, company, seller_group, sum(units) AS own FROM positive_balances GROUP BY ALL
)
SELECT year, state, product,
       (row_number() OVER (market ORDER BY own DESC, company, seller_group))::INTEGER AS place, company, seller_group,
       ((own + 500) // 1000)::DECIMAL(30, 0) AS volume_litres,
       (((200000 * own // sum(own) OVER market + 1) // 2)::INTEGER * 0.001)::DECIMAL(7, 3) AS share_pct
FROM companies
WINDOW market AS (PARTITION BY year, state, product)
