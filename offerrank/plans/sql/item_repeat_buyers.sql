WITH promoted AS (
    SELECT DISTINCT item_id FROM item_group_members WHERE company = 'nor' AND group_id = '2025CLEARANCE'),
per_client AS (
    SELECT l.item_id, l.invoice_account AS client_id, COUNT(DISTINCT l.invoice_id) AS invoices
    FROM invoice_lines l
    WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND l.invoice_id IS NOT NULL
      AND l.invoice_account IN (SELECT client_code FROM mailing_list)
      AND l.item_id IN (SELECT item_id FROM promoted)
    GROUP BY 1, 2)
SELECT p.item_id, COUNT(c.client_id) AS buyers, COUNT(*) FILTER (WHERE c.invoices >= 2) AS repeat_buyers,
       CASE WHEN COUNT(c.client_id) > 0
            THEN CAST(COUNT(*) FILTER (WHERE c.invoices >= 2) AS DOUBLE) / COUNT(c.client_id) END AS repeat_rate
FROM promoted p LEFT JOIN per_client c ON c.item_id = p.item_id
GROUP BY 1
