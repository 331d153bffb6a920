WITH promoted_categories AS (
    SELECT DISTINCT i.category FROM item_group_members g JOIN inventory_items i ON i.item_id = g.item_id
    WHERE g.company = 'nor' AND g.group_id = '2025CLEARANCE' AND i.category IS NOT NULL)
SELECT l.invoice_account AS client_id, i.category, date_trunc('quarter', l.invoice_date)::DATE AS quarter_start,
       COUNT(*) AS line_count
FROM invoice_lines l JOIN inventory_items i ON i.item_id = l.item_id
WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
  AND l.invoice_id IS NOT NULL
  AND l.invoice_account IN (SELECT client_code FROM mailing_list)
  AND i.category IN (SELECT category FROM promoted_categories)
GROUP BY 1, 2, 3
