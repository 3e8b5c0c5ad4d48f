-- uses: reconcile_volumes
SELECT year, recon_group, state,
       (row_number() OVER (PARTITION BY year, recon_group ORDER BY abs(r.difference_pct) DESC, state))::INTEGER
           AS place,
       months,
       round(r.seller_litres)::DECIMAL(30, 0) AS seller_litres,
       round(r.municipal_litres)::DECIMAL(30, 0) AS municipal_litres,
       round(r.difference_litres)::DECIMAL(30, 0) AS difference_litres,
       ((sign(r.difference_litres) * (
           (200000 * {units:abs(r.difference_litres)} // {units:nullif(r.municipal_litres, 0)} + 1) // 2
       ))::DECIMAL(34, 0) * 0.001)::DECIMAL(38, 3) AS difference_pct,
       status
FROM reconcile_volumes AS r
