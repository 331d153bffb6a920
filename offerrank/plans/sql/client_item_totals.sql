SELECT invoice_account, item_id, SUM(line_amount) AS revenue, COUNT(invoice_id) AS line_count,
       SUM(qty) AS qty, COUNT(*) AS lines
FROM invoice_lines WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
GROUP BY invoice_account, item_id
