-- uses: state_month_mart
SELECT year(month_start)::INTEGER AS year, product, count(*) AS markets,
       nullif(corr(median_price, ln(if(net_litres > -1, 1 + net_litres, NULL))), 'NaN')::DECIMAL(5, 4)
           AS corr_log_volume,
       nullif(corr(median_price, hhi), 'NaN')::DECIMAL(5, 4) AS corr_hhi,
       nullif(corr(median_price, top3_share_pct), 'NaN')::DECIMAL(5, 4) AS corr_top3
FROM state_month_mart
WHERE has_price AND has_volume
GROUP BY ALL
