-- uses: conformed_cells
WITH written AS (
    SELECT *, if(data_type = 'boolean', upper(cell[1]) || cell[2:], cell) AS text,
           (if(data_type IN ('int', 'decimal(20,3)'), try_cast(cell AS DECIMAL(20, 3)), 0), cell) AS position
    FROM conformed_cells
)
SELECT table_name, column_name, data_type, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       ((2000000 * missing_count // row_count + 1) // 2 * 0.0001)::DECIMAL(7, 4) AS missing_pct,
       count(DISTINCT cell) AS distinct_count, arg_min(text, position) AS min_value,
       arg_max(text, position) AS max_value
FROM written
GROUP BY table_name, column_name, data_type
