-- uses: positive_balances
WITH ranked AS (
    SELECT year, state, product, company, sum(units) AS own,
           row_number() OVER (PARTITION BY year, state, product ORDER BY own DESC, company) AS place
    FROM positive_balances
    GROUP BY year, state, product, company
), markets AS (
    SELECT year, state, product, count(*) AS companies, sum(own) AS total, sum(own * own) AS squares,
           sum(own) FILTER (place <= 3) AS top3, max(own) AS largest, min(company) FILTER (place = 1) AS leader
    FROM ranked
    GROUP BY ALL
)
SELECT year, state, product, ((total + 500) // 1000)::DECIMAL(30, 0) AS volume_litres, companies,
       ((20000 * squares // (total * total) + 1) // 2)::INTEGER AS hhi,
       (((20000 * top3 // total + 1) // 2)::INTEGER * 0.01)::DECIMAL(6, 2) AS top3_share_pct,
       leader,
       (((20000 * largest // total + 1) // 2)::INTEGER * 0.01)::DECIMAL(6, 2) AS leader_share_pct,
       CASE WHEN 10000 * squares < 1500 * total * total THEN 'BAIXA_CONCENTRACAO'
            WHEN 10000 * squares < 2500 * total * total THEN 'CONCENTRACAO_MODERADA'
            ELSE 'ALTA_CONCENTRACAO' END AS band
FROM markets
