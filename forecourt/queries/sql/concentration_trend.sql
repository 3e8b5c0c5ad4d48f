-- uses: market_concentration
WITH compared AS (
    SELECT m.month_start, m.state, m.product, m.hhi, m.leader, p.hhi AS previous_hhi, p.leader AS previous_leader,
           y.hhi AS year_ago_hhi, m.leader <> p.leader AS leader_changed
    FROM market_concentration AS m
    LEFT JOIN market_concentration AS p
        ON p.state = m.state AND p.product = m.product AND p.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN market_concentration AS y
        ON y.state = m.state AND y.product = m.product AND y.month_start = m.month_start - INTERVAL 12 MONTH
), reigns AS (
    SELECT *, count(*) FILTER (leader_changed IS NOT FALSE) OVER (PARTITION BY state, product ORDER BY month_start)
        AS reign
    FROM compared
)
SELECT * EXCLUDE (reign),
       (row_number() OVER (PARTITION BY state, product, reign ORDER BY month_start))::INTEGER AS leader_months
FROM reigns
