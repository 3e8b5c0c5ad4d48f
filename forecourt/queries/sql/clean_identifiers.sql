WITH sales AS (
    SELECT ano, codigo_ibge FROM municipal_gasoline UNION ALL SELECT ano, codigo_ibge FROM municipal_ethanol
), identifiers AS (
    SELECT 'tax_id' AS kind, cnpj_da_revenda AS raw_value, {tax_id:cnpj_da_revenda} AS cleaned FROM price_survey
    UNION ALL SELECT 'tax_id', cnpj, {tax_id:cnpj} FROM outlet_registry
    UNION ALL SELECT 'code', codigo_ibge, {code:codigo_ibge} FROM sales
    UNION ALL SELECT 'year', ano, {integer:ano}::VARCHAR FROM sales
)
SELECT kind, raw_value, cleaned,
       CASE kind WHEN 'tax_id' THEN length(cleaned) = 14
                 WHEN 'code' THEN regexp_full_match(cleaned, '[0-9]{7}')
                 ELSE coalesce(cleaned IN ('2022', '2023', '2024'), false) END AS is_valid,
       count(*) AS row_count
FROM identifiers
WHERE raw_value IS NOT NULL
GROUP BY ALL
