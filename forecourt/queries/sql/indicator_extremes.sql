-- uses: annual_price_summary
WITH states AS (
    SELECT * FROM annual_price_summary WHERE year = 2024 AND product = 'ETANOL_HIDRATADO'
), indicators AS (
    SELECT 'PRECO_MEDIANO' AS indicator, state, median_price::DOUBLE AS indicator_value FROM states
    UNION ALL SELECT 'SPREAD_P90_P10', state, mean_spread::DOUBLE FROM states
    UNION ALL SELECT 'COLETAS_ANUAIS', state, observations::DOUBLE FROM states
)
SELECT indicator, 'MAIOR' AS direction, state, indicator_value FROM indicators
QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY indicator_value DESC, state) = 1
UNION ALL
SELECT indicator, 'MENOR', state, indicator_value FROM indicators
QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY indicator_value, state) = 1
