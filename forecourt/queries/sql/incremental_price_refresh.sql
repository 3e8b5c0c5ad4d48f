-- uses: state_month_prices
SELECT month_start, state, product, observations, outlets, municipalities, median_price, spread,
       year(loaded) || if(month(loaded) <= 6, '-1', '-2') AS refreshed_by
FROM state_month_prices
JOIN (
    SELECT date_trunc('month', {day:data_da_coleta})::DATE AS month_start, max(data_ingestao) AS loaded
    FROM price_survey
    GROUP BY ALL
) USING (month_start)
