-- The first five rows of every uploaded file, in input order.
SELECT source_file, CAST(preview_row AS INTEGER) AS preview_row, row_ord, sheet_row, cnpj, empresa, uf_preco, municipio, item
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_ord) AS preview_row FROM sheet_rows)
WHERE preview_row <= 5
