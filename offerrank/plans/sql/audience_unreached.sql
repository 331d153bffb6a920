{campaign_base}
SELECT a.client_id,
       a.client_id IN (SELECT account_num FROM customer_accounts) AS known,
       (SELECT COUNT(*) FROM invoice_lines l WHERE l.invoice_account = a.client_id
          AND l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31') AS window_lines
FROM audience a
WHERE a.client_id NOT IN (SELECT client_id FROM recommendations)
