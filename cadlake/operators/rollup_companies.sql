-- Per raw ID text: first known company and state, each on its own, and item count.
SELECT cnpj, first(empresa ORDER BY row_ord) FILTER (WHERE empresa IS NOT NULL) AS empresa,
       first(uf_preco ORDER BY row_ord) FILTER (WHERE uf_preco IS NOT NULL) AS uf_preco,
       count(item) AS itens
FROM sheet_rows WHERE cnpj IS NOT NULL GROUP BY cnpj
