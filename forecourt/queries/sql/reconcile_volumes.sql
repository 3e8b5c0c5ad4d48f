-- uses: conform_seller_volumes conform_municipal_sales
WITH declared AS (
    SELECT year(month_start)::INTEGER AS year, state, recon_group,
           sum(volume_litres)::DECIMAL(30, 3) AS seller_litres, count(DISTINCT month_start) AS months
    FROM conform_seller_volumes
    WHERE month_start IS NOT NULL AND volume_litres IS NOT NULL AND state_valid
    GROUP BY ALL
), sold AS (
    SELECT year, state, recon_group, sum(volume_litres)::DECIMAL(30, 3) AS municipal_litres
    FROM conform_municipal_sales
    WHERE volume_valid
    GROUP BY ALL
)
SELECT year, state, recon_group, seller_litres, municipal_litres, months,
       seller_litres - municipal_litres AS difference_litres,
       100 * difference_litres / nullif(municipal_litres, 0) AS difference_pct,
       CASE WHEN difference_litres IS NULL THEN 'SEM_BASE_COMPARAVEL'
            WHEN months < 12 THEN 'PERIODO_INCOMPLETO'
            WHEN municipal_litres <> 0 AND 100 * abs(difference_litres) <= municipal_litres THEN 'COMPATIVEL'
            ELSE 'DIVERGENCIA_DE_ESCOPO' END AS status
FROM declared FULL JOIN sold USING (year, state, recon_group)
WHERE recon_group <> 'NAO_MAPEADO'
