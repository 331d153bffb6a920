WITH sold AS (
    SELECT r.region_code, i.category, DATE_TRUNC('quarter', l.invoice_date)::DATE AS quarter, l.line_amount, l.invoice_id, l.invoice_account
    FROM invoice_lines l LEFT JOIN account_regions r ON r.account_num = l.invoice_account
    LEFT JOIN inventory_items i ON i.item_id = l.item_id
    WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31')
SELECT region_code, category, quarter, GROUPING(region_code) = 0 AS by_region, GROUPING(category) = 0 AS by_category,
       GROUPING(quarter) = 0 AS by_quarter, SUM(line_amount) AS revenue, COUNT(invoice_id) AS line_count,
       COUNT(DISTINCT invoice_account) AS clients
FROM sold GROUP BY CUBE (region_code, category, quarter)
