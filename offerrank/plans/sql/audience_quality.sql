SELECT m.client_code, COUNT(*) AS list_rows, COUNT(DISTINCT m.email) AS emails,
       m.client_code IN (SELECT account_num FROM customer_accounts) AS known,
       m.client_code <> regexp_replace(m.client_code, '^\s+|\s+$', '', 'g') AS padded
FROM mailing_list m GROUP BY m.client_code
