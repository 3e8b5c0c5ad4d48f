-- uses: seller_net_volume
SELECT *, year(month_start)::INTEGER AS year, {units:net_litres} AS units FROM seller_net_volume WHERE net_litres > 0
