-- uses: product_rules
SELECT product, min(nullif(family, '')) AS family, min(nullif(recon_group, '')) AS recon_group,
       coalesce(string_agg(DISTINCT compatibility, ' | ' ORDER BY compatibility), '') AS compatibilities,
       bool_or(is_main) AS is_main
FROM product_rules
GROUP BY product
