-- uses: product_rule_candidates
SELECT *
FROM product_rule_candidates
QUALIFY row_number() OVER (
    PARTITION BY feed, source_product ORDER BY product, family, recon_group, compatibility, is_main, note
) = 1
