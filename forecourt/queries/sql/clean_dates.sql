-- uses: registry_rows
WITH parsed AS (
    SELECT source_column, raw_value, count(*) AS row_count,
           if(source_column = 'periodo', {month:raw_value}, {day:raw_value}) AS parsed_date
    FROM (
        SELECT 'data_da_coleta' AS source_column, data_da_coleta AS raw_value FROM price_survey
        UNION ALL SELECT 'datapublicacao', datapublicacao FROM registry_rows
        UNION ALL SELECT 'datavinculacao', datavinculacao FROM registry_rows
        UNION ALL SELECT 'periodo', periodo FROM seller_volumes
    )
    WHERE raw_value IS NOT NULL
    GROUP BY source_column, raw_value
)
SELECT source_column, raw_value, parsed_date, year(parsed_date)::INTEGER AS year, month(parsed_date)::INTEGER AS month,
       date_trunc('month', parsed_date)::DATE AS month_start, date_trunc('week', parsed_date)::DATE AS week_start,
       weekofyear(parsed_date)::INTEGER AS iso_week, row_count
FROM parsed
