-- uses: market_sums
SELECT month_start, state, product, sellers, 10000 * (squares / (total * total)) AS hhi,
       100 * (top3 / total) AS top3_share_pct, leader, 100 * (largest / total) AS leader_share_pct,
       CASE WHEN 10000 * squares < 1500 * total * total THEN 'BAIXA_CONCENTRACAO'
            WHEN 10000 * squares < 2500 * total * total THEN 'CONCENTRACAO_MODERADA'
            ELSE 'ALTA_CONCENTRACAO' END AS band
FROM market_sums
