-- Suppliers, items and distinct categories per state.
SELECT state, count(*) AS suppliers, CAST(coalesce(sum(items), 0) AS BIGINT) AS items, count(DISTINCT category) AS categories
FROM dashboard_suppliers GROUP BY state
