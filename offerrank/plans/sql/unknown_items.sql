SELECT l.item_id, COUNT(*) AS lines, MIN(l.invoice_date) AS first_date, MAX(l.invoice_date) AS last_date,
       upper(trim(l.item_id)) IN (SELECT item_id FROM inventory_items) AS canonical_known
FROM invoice_lines l
WHERE l.item_id IS NOT NULL AND l.item_id NOT IN (SELECT item_id FROM inventory_items)
GROUP BY l.item_id
