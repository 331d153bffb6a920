SELECT p.item_id, i.item_id IS NOT NULL AS in_catalog, i.category
FROM (SELECT DISTINCT item_id FROM item_group_members WHERE company = 'nor' AND group_id = '2025CLEARANCE') p
LEFT JOIN inventory_items i ON i.item_id = p.item_id
