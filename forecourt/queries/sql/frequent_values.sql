-- uses: conformed_cells
WITH counted AS (
    SELECT table_name, column_name, cell, count(*) AS n,
           row_number() OVER (PARTITION BY table_name, column_name, cell IS NULL ORDER BY n DESC, cell) AS place
    FROM conformed_cells
    WHERE data_type IN ('string', 'boolean')
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, string_agg(cell || ' (' || n || ')', ' | ' ORDER BY place) AS top_values
FROM counted
WHERE place <= 5
GROUP BY ALL
