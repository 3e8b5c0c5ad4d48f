-- uses: product_rules
WITH typed AS (
    SELECT arquivo_origem AS source_file, {month:periodo} AS month_start, {fold:uf_destino} AS state,
           {trim:vendedor} AS seller, {key:vendedor} AS seller_key, {fold:produto} AS source_product,
           {amount:qtd_produto_liquido} AS volume_litres
    FROM seller_volumes
), mapped AS (
    SELECT source_file, month_start, state, seller, seller_key, source_product,
           coalesce(product, 'NAO_MAPEADO') AS product, coalesce(recon_group, 'NAO_MAPEADO') AS recon_group,
           coalesce(is_main, false) AS is_main, volume_litres,
           regexp_full_match(state, '[A-Z]{2}') AS state_valid, volume_litres < 0 AS is_negative,
           sha256(concat_ws('||', month_start, state, source_product, seller_key)) AS row_key
    FROM typed LEFT JOIN (FROM product_rules WHERE feed = 'LOGISTICA_MERCADO') USING (source_product)
    WHERE month_start IS NULL OR year(month_start) BETWEEN 2022 AND 2024
)
SELECT *,
       count(*) OVER (PARTITION BY row_key) > 1 AS repeated,
       month_start IS NOT NULL AND volume_litres IS NOT NULL AND state_valid AND seller_key <> ''
           AND is_main AND product <> 'NAO_MAPEADO' AS eligible
FROM mapped
