SELECT l.*, i.category,
       COALESCE(l.item_id IN (SELECT item_id FROM item_group_members
                              WHERE company = 'nor' AND group_id = '2025CLEARANCE'), FALSE) AS promoted
FROM invoice_lines l LEFT JOIN inventory_items i ON i.item_id = l.item_id
