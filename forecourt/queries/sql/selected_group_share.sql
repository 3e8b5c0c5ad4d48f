-- uses: positive_balances
SELECT year, state, product, seller_group,
       (((own + 500000) // 1000000)::BIGINT * 0.001)::DECIMAL(30, 3) AS million_litres,
       (((200000 * own // total + 1) // 2)::INTEGER * 0.001)::DECIMAL(7, 3) AS share_pct
FROM (
    SELECT year, state, product, seller_group, sum(units) AS own,
           sum(own) OVER (PARTITION BY year, state, product) AS total
    FROM positive_balances
    GROUP BY year, state, product, seller_group
)
WHERE seller_group IN ('Veltrana', 'Ombrizé', 'Quirambo', 'Tazulia')
