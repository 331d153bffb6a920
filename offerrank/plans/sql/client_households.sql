WITH RECURSIVE accounts AS (
    SELECT account_num AS client_id, LOWER(TRIM(email)) AS email FROM customer_accounts
    UNION SELECT client_code, LOWER(TRIM(email)) FROM mailing_list),
links AS (
    SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM accounts a JOIN accounts b ON a.email = b.email AND a.email LIKE '%@%'),
reached AS (
    SELECT client_id AS start, client_id AS node FROM accounts
    UNION SELECT start, b FROM reached JOIN links ON node = a),
homes AS (SELECT start AS client_id, MIN(node) AS household_id, COUNT(DISTINCT node) AS accounts FROM reached GROUP BY start)
SELECT client_id, household_id, accounts FROM homes
