-- uses: state_month_prices
WITH ethanol AS (
    SELECT month_start, state, median_price AS price FROM state_month_prices WHERE product = 'ETANOL_HIDRATADO'
), gasoline AS (
    SELECT month_start, state, median_price AS rival_price FROM state_month_prices WHERE product = 'GASOLINA_C'
)
SELECT month_start, state, price, rival_price,
       (((20000 * {units:price} // {units:rival_price} + 1) // 2)::BIGINT * 0.01)::DECIMAL(26, 2) AS parity_pct,
       price <= 0.7 * rival_price AS pays_off
FROM ethanol FULL JOIN gasoline USING (month_start, state)
