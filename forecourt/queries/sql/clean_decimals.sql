SELECT source_column, raw_value, {amount:raw_value} AS amount, count(*) AS row_count
FROM (
    SELECT 'valor_de_venda' AS source_column, valor_de_venda AS raw_value FROM price_survey
    UNION ALL SELECT 'qtd_produto_liquido', qtd_produto_liquido FROM seller_volumes
    UNION ALL SELECT 'vendas', vendas FROM municipal_gasoline
    UNION ALL SELECT 'vendas', vendas FROM municipal_ethanol
)
WHERE raw_value IS NOT NULL
GROUP BY source_column, raw_value
