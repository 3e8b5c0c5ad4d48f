-- uses: product_rules
WITH declared AS (
    SELECT *
    FROM (
        SELECT {month:periodo} AS month_start, {fold:uf_destino} AS state, {key:vendedor} AS seller_key,
               {fold:produto} AS source_product, {amount:qtd_produto_liquido} AS litres, data_ingestao::DATE AS loaded
        FROM seller_volumes
    )
    JOIN (FROM product_rules WHERE feed = 'LOGISTICA_MERCADO') USING (source_product)
    WHERE year(month_start) BETWEEN 2022 AND 2024 AND litres IS NOT NULL AND regexp_full_match(state, '[A-Z]{2}')
        AND seller_key <> '' AND is_main AND product <> 'NAO_MAPEADO'
), loads AS (
    SELECT month_start, state, product, loaded AS load_date, count(*) AS new_rows, sum(litres) AS change_litres
    FROM declared
    GROUP BY ALL
), balances AS (
    SELECT loads.*, seller_key, sum(litres) AS balance, greatest({units:sum(litres)}, 0) AS units
    FROM loads JOIN declared USING (month_start, state, product)
    WHERE loaded <= load_date
    GROUP BY ALL
), sums AS (
    SELECT month_start, state, product, load_date, new_rows, change_litres, sum(balance) AS net_litres,
           count(*) FILTER (units > 0) AS sellers, nullif(sum(units), 0) AS total, sum(units * units) AS squares,
           first(seller_key ORDER BY units DESC, seller_key) FILTER (units > 0) AS leader_key
    FROM balances
    GROUP BY ALL
), banded AS (
    SELECT *, CASE WHEN 10000 * squares < 1500 * total * total THEN 'BAIXA_CONCENTRACAO'
                   WHEN 10000 * squares < 2500 * total * total THEN 'CONCENTRACAO_MODERADA'
                   WHEN sellers > 0 THEN 'ALTA_CONCENTRACAO' END AS band
    FROM sums
)
SELECT month_start, state, product, load_date, (row_number() OVER history)::INTEGER AS version, new_rows,
       change_litres::DECIMAL(30, 3) AS change_litres, net_litres::DECIMAL(30, 3) AS net_litres, sellers,
       10000 * (squares / (total * total)) AS hhi, band, leader_key,
       if(version > 1, leader_key IS DISTINCT FROM lag(leader_key) OVER history, NULL) AS leader_changed,
       if(version > 1, band IS DISTINCT FROM lag(band) OVER history, NULL) AS band_changed
FROM banded
WINDOW history AS (PARTITION BY month_start, state, product ORDER BY load_date)
