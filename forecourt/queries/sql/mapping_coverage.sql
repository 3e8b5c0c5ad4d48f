-- uses: conform_prices conform_municipal_sales conform_seller_volumes product_rule_candidates seller_rule_history
WITH entries (mapping, lookup_key, rules, data_rows, litres) AS (
    SELECT 'PRECOS', source_product, 0, 1, NULL FROM conform_prices
    UNION ALL SELECT 'VENDAS_MUNICIPAIS', source_product, 0, 1, volume_litres FROM conform_municipal_sales
    UNION ALL SELECT 'LOGISTICA_MERCADO', source_product, 0, 1, volume_litres FROM conform_seller_volumes
    UNION ALL SELECT 'seller', seller_key, 0, 1, volume_litres FROM conform_seller_volumes WHERE seller_key <> ''
    UNION ALL SELECT feed, source_product, 1, 0, NULL
        FROM (SELECT DISTINCT * EXCLUDE (note) FROM product_rule_candidates)
    UNION ALL SELECT 'seller', seller_key, 1, 0, NULL FROM (SELECT DISTINCT * EXCLUDE (note) FROM seller_rule_history)
), counted AS (
    SELECT mapping, lookup_key, sum(rules)::BIGINT AS rule_count, sum(data_rows)::BIGINT AS row_count,
           sum(litres)::DECIMAL(30, 3) AS volume_litres
    FROM entries
    GROUP BY mapping, lookup_key
)
SELECT *, 100 * row_count / nullif(sum(row_count) OVER (PARTITION BY mapping), 0) AS row_pct,
       CASE WHEN rule_count = 0 THEN 'unmapped' WHEN row_count = 0 THEN 'unused'
            WHEN rule_count > 1 THEN 'conflicting' ELSE 'mapped' END AS status
FROM counted
