SELECT {fold:fonte} AS feed, {fold:produto_origem_normalizado} AS source_product,
       {fold:produto_analitico} AS product, {fold:familia} AS family,
       {fold:grupo_reconciliacao_municipal} AS recon_group,
       lower({trim:compatibilidade_analitica}) AS compatibility,
       lower({trim:usar_analise_principal}) IN ('true', '1', 'sim', 's') AS is_main,
       observacao AS note
FROM product_map
