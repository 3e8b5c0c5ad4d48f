-- uses: product_rules
SELECT arquivo_origem AS source_file, count(*) AS row_count,
       count(*) - count(obs_date) AS undated,
       count(*) FILTER (year(obs_date) NOT BETWEEN 2022 AND 2024) AS out_of_range,
       count(*) FILTER (coalesce({amount:valor_de_venda}, 0) <= 0) AS invalid_price,
       count(*) FILTER (length({tax_id:cnpj_da_revenda}) <> 14) AS bad_tax_id,
       count(*) FILTER (coalesce(product, 'NAO_MAPEADO') = 'NAO_MAPEADO') AS unmapped,
       count(*) FILTER (obs_date < date_trunc('month', data_ingestao) - INTERVAL 1 MONTH) AS late
FROM (SELECT *, {day:data_da_coleta} AS obs_date, {fold:produto} AS source_product FROM price_survey)
LEFT JOIN (FROM product_rules WHERE feed = 'PRECOS') USING (source_product)
GROUP BY arquivo_origem
