WITH w AS (SELECT item_id FROM invoice_lines WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31')
SELECT item_id, COUNT(*) AS lines FROM w WHERE item_id IS NOT NULL GROUP BY item_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM w)
