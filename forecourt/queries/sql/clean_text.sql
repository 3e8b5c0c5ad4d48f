SELECT source_column, raw_value, {fold:raw_value} AS folded, {key:raw_value} AS name_key, count(*) AS row_count
FROM (
    SELECT 'municipio' AS source_column, municipio AS raw_value FROM price_survey
    UNION ALL SELECT 'vendedor', vendedor FROM seller_volumes
    UNION ALL SELECT 'razaosocial', razaosocial FROM outlet_registry
)
WHERE raw_value IS NOT NULL
GROUP BY source_column, raw_value
