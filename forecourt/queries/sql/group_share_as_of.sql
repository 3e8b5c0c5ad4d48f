-- uses: positive_balances seller_rule_history
WITH grouped AS (
    SELECT month_start, state, product, net_litres, coalesce((
        SELECT r.seller_group
        FROM seller_rule_history AS r
        WHERE r.seller_key = b.seller_key
          AND (r.valid_from IS NULL OR r.valid_from <= b.month_start)
          AND (r.valid_to IS NULL OR r.valid_to >= b.month_start)
        ORDER BY r.valid_from DESC NULLS LAST, r.seller_group
        LIMIT 1
    ), 'NAO CLASSIFICADO') AS seller_group
    FROM positive_balances AS b
)
SELECT month_start, state, product, seller_group, count(*) AS sellers, sum(net_litres)::DECIMAL(30, 3) AS volume_litres,
       100 * volume_litres / sum(volume_litres) OVER (PARTITION BY month_start, state, product) AS share_pct
FROM grouped
GROUP BY month_start, state, product, seller_group
