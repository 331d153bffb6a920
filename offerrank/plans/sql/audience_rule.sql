SELECT DISTINCT account_num AS client_id FROM customer_accounts
WHERE company = 'nor' AND cust_class IN ('DST', 'KEY', 'A', 'B') AND price_group = 'WHOLESALE'
  AND email LIKE '%@%'
