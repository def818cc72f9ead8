-- Suppliers, total items, distinct states and PR's share of suppliers.
SELECT count(*) AS companies, CAST(coalesce(sum(items), 0) AS BIGINT) AS total_items, count(DISTINCT state) AS states,
       round(100.0 * count(*) FILTER (WHERE state = 'PR') / nullif(count(*), 0), 1) AS share_pct
FROM dashboard_suppliers
