-- uses: conform_prices conform_seller_volumes
WITH outcomes(feed, source_file, outcome) AS (
    SELECT 'price_survey', arquivo_origem, if(obs_date IS NULL, 'undated', 'out_of_range')
    FROM (SELECT arquivo_origem, {day:data_da_coleta} AS obs_date FROM price_survey)
    WHERE obs_date IS NULL OR year(obs_date) NOT BETWEEN 2022 AND 2024
    UNION ALL
    SELECT 'price_survey', source_file,
           CASE WHEN eligible THEN 'eligible' WHEN NOT survivor THEN 'superseded'
                WHEN NOT price_valid THEN 'invalid_price'
                WHEN code IS NULL THEN 'unresolved_municipality' ELSE 'unmapped_product' END
    FROM conform_prices
    UNION ALL
    SELECT 'seller_volumes', arquivo_origem, 'out_of_range'
    FROM seller_volumes
    WHERE year({month:periodo}) NOT BETWEEN 2022 AND 2024
    UNION ALL
    SELECT 'seller_volumes', source_file,
           CASE WHEN eligible THEN 'eligible' WHEN month_start IS NULL THEN 'undated'
                WHEN NOT state_valid THEN 'invalid_state' WHEN seller_key = '' THEN 'blank_seller'
                WHEN volume_litres IS NULL THEN 'missing_volume' WHEN product = 'NAO_MAPEADO' THEN 'unmapped_product'
                ELSE 'secondary_product' END
    FROM conform_seller_volumes
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
