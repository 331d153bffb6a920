WITH chosen AS (
    SELECT account_num, ANY_VALUE(email) AS email, ANY_VALUE(cust_name) AS cust_name FROM customer_accounts
    WHERE company = 'nor' AND cust_class IN ('DST', 'KEY', 'A', 'B') AND price_group = 'WHOLESALE'
      AND email LIKE '%@%'
    GROUP BY account_num)
SELECT c.email, c.cust_name AS client_name, c.account_num AS client_code, r.sales_centre, r.region_code AS point_of_sale
FROM chosen c LEFT JOIN account_regions r ON r.account_num = c.account_num
