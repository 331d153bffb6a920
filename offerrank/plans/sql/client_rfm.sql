SELECT invoice_account AS client_id, MAX(invoice_date) AS last_invoice_date,
       DATE '2025-12-31' - MAX(invoice_date) AS recency_days,
       COUNT(DISTINCT invoice_id) AS invoices, COUNT(*) AS lines, SUM(line_amount) AS revenue
FROM invoice_lines
WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
  AND invoice_id IS NOT NULL
  AND invoice_account IN (SELECT client_code FROM mailing_list)
GROUP BY 1
