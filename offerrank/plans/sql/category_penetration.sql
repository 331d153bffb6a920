WITH promoted AS (
    SELECT DISTINCT g.item_id, i.category FROM item_group_members g JOIN inventory_items i ON i.item_id = g.item_id
    WHERE g.company = 'nor' AND g.group_id = '2025CLEARANCE' AND i.category IS NOT NULL),
cats AS (SELECT category, COUNT(DISTINCT item_id) AS promoted_items FROM promoted GROUP BY 1),
buyers AS (
    SELECT i.category, COUNT(DISTINCT l.invoice_account) AS buyers
    FROM invoice_lines l JOIN inventory_items i ON i.item_id = l.item_id
    WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND l.invoice_id IS NOT NULL
      AND l.invoice_account IN (SELECT client_code FROM mailing_list)
    GROUP BY 1),
audience AS (SELECT COUNT(DISTINCT client_code) AS n FROM mailing_list)
SELECT c.category, c.promoted_items, COALESCE(b.buyers, 0) AS buyers, a.n AS audience_clients,
       CASE WHEN a.n > 0 THEN CAST(COALESCE(b.buyers, 0) AS DOUBLE) / a.n END AS penetration
FROM cats c LEFT JOIN buyers b ON b.category = c.category, audience a
