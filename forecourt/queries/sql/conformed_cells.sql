-- uses: conform_prices conform_seller_volumes conform_registry
-- Every cell of the conformed feeds as text, with its type. A missing value is null.
WITH cells AS (
    SELECT 'conform_prices' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM conform_prices) ON COLUMNS(*))
    UNION ALL SELECT 'conform_municipal_sales', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM conform_municipal_sales) ON COLUMNS(*))
    UNION ALL SELECT 'conform_seller_volumes', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM conform_seller_volumes) ON COLUMNS(*))
    UNION ALL SELECT 'conform_registry', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM conform_registry) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
       CASE value[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(value[1]) END AS data_type,
       if({trim:value[2]} = '', NULL, value[2]) AS cell
FROM cells
