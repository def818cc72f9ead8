-- One pending manual-research row per raw ID text.
WITH r AS (SELECT cnpj, first(empresa ORDER BY row_ord) FILTER (WHERE empresa IS NOT NULL) AS empresa,
       first(uf_preco ORDER BY row_ord) FILTER (WHERE uf_preco IS NOT NULL) AS uf_preco,
       count(item) AS itens
FROM sheet_rows WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT cnpj AS CNPJ, empresa AS Empresa, uf_preco AS UF_Preco, itens AS Total_Itens, 'Pendente' AS Cidade, 'Manual' AS Fonte,
       TIMESTAMP '2025-01-01 00:00:00' AS Data_Busca
FROM r
