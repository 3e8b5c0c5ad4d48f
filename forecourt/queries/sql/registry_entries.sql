-- uses: registry_rows
-- Typed registry rows of all batches.
SELECT lote_id AS batch_id, data_ingestao::DATE AS snapshot_date, {tax_id:cnpj} AS tax_id,
       {trim:codigoisimp} AS registry_code, {trim:autorizacao} AS permit, {trim:razaosocial} AS legal_name,
       {trim:endereco} AS address, {trim:bairro} AS district, {trim:cep} AS postcode, {fold:uf} AS state,
       {trim:municipio} AS municipality, coalesce({trim:bandeira}, 'NAO INFORMADA') AS brand,
       {day:datapublicacao} AS published_on, {day:datavinculacao} AS linked_on, length(tax_id) = 14 AS tax_id_valid,
       sha256(tax_id || '||' || state || '||' || brand) AS row_key
FROM registry_rows
