-- uses: product_rules dim_municipality
WITH typed AS (
    SELECT arquivo_origem AS source_file, {fold:estado_sigla} AS state, {trim:municipio} AS municipality,
           {fold:municipio} AS folded_name, {tax_id:cnpj_da_revenda} AS tax_id, {trim:revenda} AS outlet,
           concat_ws(' ', {trim:nome_da_rua}, {trim:numero_rua}) AS address, {trim:bandeira} AS brand,
           {fold:produto} AS source_product, {day:data_da_coleta} AS obs_date, {amount:valor_de_venda} AS price,
           {trim:unidade_de_medida} AS unit
    FROM price_survey
), resolved AS (
    SELECT source_file, state, municipality, code, tax_id, outlet, address, brand, source_product,
           coalesce(product, 'NAO_MAPEADO') AS product, coalesce(is_main, false) AS is_main, obs_date, price, unit,
           sha256(tax_id || '||' || source_product || '||' || obs_date) AS row_key,
           coalesce(price > 0, false) AS price_valid
    FROM typed
    LEFT JOIN (SELECT state, folded_name, min(code) AS code FROM dim_municipality GROUP BY ALL)
        USING (state, folded_name)
    LEFT JOIN (FROM product_rules WHERE feed = 'PRECOS') USING (source_product)
    WHERE year(obs_date) BETWEEN 2022 AND 2024
)
SELECT *,
       count(*) OVER (PARTITION BY row_key) > 1 AS repeated,
       row_number() OVER (
           PARTITION BY row_key ORDER BY source_file, price, code, state, brand, municipality, outlet, address, unit
       ) = 1 AS survivor,
       survivor AND price_valid AND code IS NOT NULL AND product <> 'NAO_MAPEADO' AS eligible
FROM resolved
