WITH promoted AS (
    SELECT DISTINCT item_id FROM item_group_members WHERE company = 'vst' AND group_id = '2025CLEARANCE'),
totals AS (
    SELECT invoice_account AS client_id, item_id, SUM(line_amount) AS revenue, COUNT(invoice_id) AS line_count,
           SUM(qty) AS qty
    FROM invoice_lines
    WHERE invoice_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
      AND item_id IN (SELECT item_id FROM promoted)
      AND invoice_account IN (SELECT client_code FROM mailing_list)
    GROUP BY invoice_account, item_id)
SELECT p.item_id, t.client_id, t.revenue, t.line_count, t.qty FROM promoted p LEFT JOIN totals t ON t.item_id = p.item_id
