WITH days AS (
    SELECT DISTINCT invoice_account AS client_id, item_id, invoice_date FROM invoice_lines
    WHERE invoice_account IN (SELECT client_code FROM mailing_list) AND invoice_id IS NOT NULL AND item_id IS NOT NULL
      AND qty > 0 AND invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'),
gaps AS (
    SELECT *, invoice_date - LAG(invoice_date) OVER (PARTITION BY client_id, item_id ORDER BY invoice_date) AS gap FROM days),
rhythm AS (
    SELECT client_id, item_id, COUNT(*) AS purchase_days, MAX(invoice_date) AS last_date, MEDIAN(gap)::DOUBLE AS usual_gap
    FROM gaps GROUP BY client_id, item_id),
due AS (SELECT *, last_date + FLOOR(usual_gap + 0.5)::INTEGER AS due_date FROM rhythm WHERE usual_gap IS NOT NULL)
SELECT client_id, item_id, purchase_days, last_date, usual_gap, due_date FROM due
WHERE due_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
