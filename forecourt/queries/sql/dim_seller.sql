-- uses: conform_seller_volumes seller_rules
SELECT seller_key, seller, first_month, last_month, coalesce(company, seller) AS company,
       coalesce(seller_group, 'NAO CLASSIFICADO') AS seller_group, rule_source, valid_from, valid_to,
       rule_source IS NOT NULL AS is_mapped
FROM (
    SELECT seller_key, min(seller) AS seller, min(month_start) AS first_month, max(month_start) AS last_month
    FROM conform_seller_volumes
    WHERE month_start IS NOT NULL
    GROUP BY seller_key
)
LEFT JOIN seller_rules USING (seller_key)
