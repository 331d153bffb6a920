WITH
promoted_categories AS (
    SELECT DISTINCT i.category FROM item_group_members g JOIN inventory_items i ON i.item_id = g.item_id
    WHERE g.company = 'nor' AND g.group_id = '2025CLEARANCE' AND i.category IS NOT NULL),
audience AS (SELECT DISTINCT client_code AS client_id FROM mailing_list),
lines AS (
    SELECT l.invoice_account AS client_id, i.category, l.invoice_id, l.invoice_date
    FROM invoice_lines l LEFT JOIN inventory_items i ON i.item_id = l.item_id
    WHERE l.invoice_account IN (SELECT client_id FROM audience)),
counts AS (
    SELECT client_id, category,
           COUNT(invoice_id) FILTER (WHERE invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS n_before,
           COUNT(invoice_id) FILTER (WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS n_after
    FROM lines WHERE category IN (SELECT category FROM promoted_categories)
    GROUP BY client_id, category),
scaled AS (
    SELECT client_id, category,
           CASE WHEN n_before >= 1 THEN n_before::DOUBLE / MAX(CASE WHEN n_before >= 1 THEN n_before END)
                OVER (PARTITION BY client_id) END AS affinity_before,
           CASE WHEN n_after >= 1 THEN n_after::DOUBLE / MAX(CASE WHEN n_after >= 1 THEN n_after END)
                OVER (PARTITION BY client_id) END AS affinity_after
    FROM counts)
SELECT client_id, category, affinity_before, affinity_after,
       COALESCE(affinity_after, 0.0) - COALESCE(affinity_before, 0.0) AS change
FROM scaled WHERE affinity_before IS NOT NULL OR affinity_after IS NOT NULL
