WITH promoted_categories AS (
    SELECT DISTINCT i.category FROM item_group_members g JOIN inventory_items i ON i.item_id = g.item_id
    WHERE g.company = 'nor' AND g.group_id = '2025CLEARANCE' AND i.category IS NOT NULL),
per_month AS (
    SELECT i.category, month(l.invoice_date) AS month, COUNT(*) AS lines
    FROM invoice_lines l JOIN inventory_items i ON i.item_id = l.item_id
    WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND l.invoice_id IS NOT NULL
      AND i.category IN (SELECT category FROM promoted_categories)
    GROUP BY 1, 2)
SELECT category, month, lines, CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY category) AS share
FROM per_month
