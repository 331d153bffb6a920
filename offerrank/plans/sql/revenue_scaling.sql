WITH t AS (
    SELECT invoice_account, item_id, SUM(line_amount) AS revenue FROM invoice_lines
    WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31' GROUP BY invoice_account, item_id),
m AS (SELECT invoice_account, MAX(abs(revenue)) AS m FROM t GROUP BY invoice_account)
SELECT t.invoice_account, t.item_id, t.revenue,
       t.revenue::DOUBLE / (CASE WHEN m.m = 0 THEN 1 ELSE m.m END)::DOUBLE AS scaled
FROM t JOIN m ON m.invoice_account = t.invoice_account
