-- uses: product_rules
WITH typed AS (
    SELECT arquivo_origem AS source_file, {integer:ano} AS year, {fold:grande_regiao} AS region, {fold:uf} AS state,
           {code:codigo_ibge} AS code, {trim:municipio} AS municipality,
           {fold:coalesce(produto, own_product)} AS source_product, {amount:vendas} AS volume_litres
    FROM (
        SELECT *, 'GASOLINA C' AS own_product FROM municipal_gasoline
        UNION ALL BY NAME
        SELECT *, 'ETANOL HIDRATADO' AS own_product FROM municipal_ethanol
    )
), mapped AS (
    SELECT typed.* EXCLUDE (volume_litres), coalesce(r.product, 'NAO_MAPEADO') AS product,
           coalesce(r.family, 'NAO_MAPEADA') AS family, coalesce(r.recon_group, 'NAO_MAPEADO') AS recon_group,
           volume_litres, coalesce(volume_litres >= 0, false) AS volume_valid,
           sha256(concat_ws('||', code, coalesce(r.product, 'NAO_MAPEADO'), year)) AS row_key
    FROM typed LEFT JOIN product_rules AS r ON r.feed = 'VENDAS_MUNICIPAIS' AND r.source_product = typed.source_product
    WHERE year BETWEEN 2022 AND 2024
)
SELECT *, count(*) OVER (PARTITION BY row_key) > 1 AS repeated FROM mapped
