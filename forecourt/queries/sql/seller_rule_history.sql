SELECT {key:vendedor_chave} AS seller_key, {trim:empresa_canonica} AS company, {trim:grupo_economico} AS seller_group,
       {trim:fonte_classificacao} AS rule_source, {day:vigencia_inicio} AS valid_from, {day:vigencia_fim} AS valid_to,
       observacao AS note
FROM seller_map
WHERE seller_key <> ''
