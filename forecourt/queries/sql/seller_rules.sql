-- uses: seller_rule_history
SELECT * FROM seller_rule_history
QUALIFY row_number() OVER (
    PARTITION BY seller_key ORDER BY company, seller_group, rule_source, valid_from, valid_to, note
) = 1
