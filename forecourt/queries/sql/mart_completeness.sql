-- uses: state_month_mart
SELECT year(month_start)::INTEGER AS year, product, count(*) AS state_months, count(DISTINCT state) AS states,
       count(*) FILTER (has_price AND has_volume) AS both_sources,
       count(*) FILTER (has_price AND NOT has_volume) AS price_only,
       count(*) FILTER (has_volume AND NOT has_price) AS volume_only
FROM state_month_mart
GROUP BY ALL
