-- uses: seller_share_rank
-- What concentration is computed from, in exact thousandths of a litre.
SELECT month_start, state, product, count(*) AS sellers, sum(units) AS total, sum(units * units) AS squares,
       sum(units) FILTER (place <= 3) AS top3, max(units) AS largest, min(company) FILTER (place = 1) AS leader,
       min(seller_key) FILTER (place = 1) AS leader_key, min(positive_litres) AS positive_litres
FROM (SELECT *, {units:net_litres} AS units FROM seller_share_rank)
GROUP BY month_start, state, product
