-- uses: price_outliers seller_share_rank municipal_year_mart reconcile_volumes
-- The rows checked and affected by every quality rule.
WITH counts(rule_id, informative, checked, affected) AS (
    SELECT 'PRECO_001', false, count(*), count(*) FILTER (NOT price_valid) FROM conform_prices
    UNION ALL SELECT 'PRECO_002', false, count(*), count(*) FILTER (length(tax_id) <> 14) FROM conform_prices
    UNION ALL SELECT 'PRECO_003', false, count(*), count(*) - count(code) FROM conform_prices
    UNION ALL SELECT 'PRECO_004', false, count(*), count(*) FILTER (product = 'NAO_MAPEADO') FROM conform_prices
    UNION ALL SELECT 'PRECO_005', true, count(*), count(*) FILTER (repeated) FROM conform_prices
    UNION ALL SELECT 'PRECO_006', true, count(*), count(*) FILTER (is_outlier) FROM price_outliers
    UNION ALL SELECT 'INTEGRIDADE_001', false, count(*),
    count(code) FILTER (code NOT IN (SELECT code FROM dim_municipality))
        FROM conform_prices
    UNION ALL SELECT 'VENDA_MUNICIPIO_001', false, count(*), count(*) FILTER (NOT volume_valid)
        FROM conform_municipal_sales
    UNION ALL SELECT 'VENDA_MUNICIPIO_002', false, count(*), count(*) FILTER (NOT regexp_full_match(code, '[0-9]{7}'))
        FROM conform_municipal_sales
    UNION ALL SELECT 'VENDA_MUNICIPIO_003', false, count(*), count(*) FILTER (product = 'NAO_MAPEADO')
        FROM conform_municipal_sales
    UNION ALL SELECT 'VENDA_MUNICIPIO_004', false, count(*), count(*) FILTER (repeated) FROM conform_municipal_sales
    UNION ALL SELECT 'LOGISTICA_001', false, count(*), count(*) - count(month_start) FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_002', true, count(*), count(*) FILTER (NOT state_valid) FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_003', false, count(*), count(*) FILTER (seller_key = '') FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_004', false, count(*), count(*) - count(volume_litres) FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_005', false, count(*), count(*) FILTER (
        source_product IN ('GASOLINA C COMUM', 'ETANOL HIDRATADO COMUM') AND product = 'NAO_MAPEADO'
    ) FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_006', true, count(*), count(*) FILTER (is_negative) FROM conform_seller_volumes
    UNION ALL SELECT 'LOGISTICA_007', false, count(*), count(*) FILTER (repeated) FROM conform_seller_volumes
    UNION ALL SELECT 'PARTICIPACAO_001', false, count(*), count(*) FILTER (net_litres NOT BETWEEN 0 AND positive_litres)
        FROM seller_share_rank
    UNION ALL SELECT 'PARTICIPACAO_002', false, count(*), count(*) FILTER (coalesce(positive_litres, 0) <= 0)
        FROM seller_share_rank
    UNION ALL SELECT 'PARTICIPACAO_003', false, count(*), count(*) FILTER (abs(total - 100) > 0.01)
        FROM (SELECT sum(share_pct) AS total FROM seller_share_rank GROUP BY month_start, state, product)
    UNION ALL SELECT 'MERCADO_MUNICIPIO_001', true, count(*), count(*) FILTER (has_sales AND NOT has_price)
        FROM municipal_year_mart
    UNION ALL SELECT 'MERCADO_MUNICIPIO_002', false, count(*), count(*) FILTER (has_price AND NOT has_sales)
        FROM municipal_year_mart
    UNION ALL SELECT 'MERCADO_MUNICIPIO_003', true, count(*), count(*) FILTER (has_price AND NOT enough_coverage)
        FROM municipal_year_mart
    UNION ALL SELECT 'RECONCILIACAO_001', true, count(*), count(*) FILTER (status = 'PERIODO_INCOMPLETO')
        FROM reconcile_volumes
    UNION ALL SELECT 'RECONCILIACAO_002', true, count(*), count(*) FILTER (status = 'DIVERGENCIA_DE_ESCOPO')
        FROM reconcile_volumes
)
SELECT rule_id, checked, affected,
       coalesce((2000000 * affected // nullif(checked, 0) + 1) // 2 * 0.0001, 0)::DECIMAL(7, 4) AS affected_pct,
       CASE WHEN affected = 0 THEN 'APROVADA' WHEN informative THEN 'INFORMATIVA' ELSE 'ATENCAO' END AS status
FROM counts
