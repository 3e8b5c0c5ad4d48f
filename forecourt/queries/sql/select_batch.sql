-- uses: registry_rows current_batch
SELECT lote_id, arquivo_origem, codigoisimp, autorizacao, datapublicacao, razaosocial, cnpj, endereco,
       bairro, cep, uf, municipio, bandeira, datavinculacao
FROM registry_rows
WHERE lote_id IN (FROM current_batch)
