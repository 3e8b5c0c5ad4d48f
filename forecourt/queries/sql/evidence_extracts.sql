-- uses: positive_balances
WITH sold AS (
    SELECT * FROM positive_balances WHERE product = 'ETANOL_HIDRATADO' AND year = 2023
), extracts AS (
    SELECT 'annual_top3' AS extract_name, state, company AS entity, sum(units) AS own FROM sold GROUP BY ALL
    UNION ALL SELECT 'december_top3', state, company, sum(units) FROM sold WHERE month(month_start) = 12 GROUP BY ALL
    UNION ALL SELECT 'groups', state, seller_group, sum(units) FROM sold GROUP BY ALL
)
SELECT extract_name, state, entity,
       (row_number() OVER (PARTITION BY extract_name, state ORDER BY own DESC, entity))::INTEGER AS place,
       (((own + 500000) // 1000000)::BIGINT * 0.001)::DECIMAL(30, 3) AS million_litres,
       (((200000 * own // total + 1) // 2)::INTEGER * 0.001)::DECIMAL(7, 3) AS share_pct
FROM (SELECT *, sum(own) OVER (PARTITION BY extract_name, state) AS total FROM extracts)
WHERE extract_name <> 'groups' OR entity IN ('Veltrana', 'Ombrizé', 'Quirambo', 'Tazulia')
QUALIFY extract_name = 'groups' OR place <= 3
