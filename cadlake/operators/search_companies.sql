-- Suppliers whose stored ID, name or state contains 'pedreira', any state.
SELECT supplier_id, name, cnpj, state, items, status, category FROM dashboard_suppliers
WHERE coalesce(contains(lower(cnpj), 'pedreira'), false) OR coalesce(contains(lower(name), 'pedreira'), false)
   OR coalesce(contains(lower(state), 'pedreira'), false)
