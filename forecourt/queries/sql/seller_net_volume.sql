-- uses: dim_seller
SELECT month_start, state, product, seller_key, company, seller_group, is_mapped,
       sum(volume_litres)::DECIMAL(30, 3) AS net_litres, (net_litres * 0.001)::DECIMAL(33, 6) AS net_m3,
       count(*) FILTER (is_negative) AS negative_rows, count(*) FILTER (repeated) AS repeated_rows
FROM conform_seller_volumes JOIN dim_seller USING (seller_key)
WHERE eligible
GROUP BY month_start, state, product, seller_key, company, seller_group, is_mapped
