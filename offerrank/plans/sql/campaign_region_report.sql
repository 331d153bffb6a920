{campaign_base}
SELECT r.region_code, COUNT(DISTINCT c.client_id) AS clients, COUNT(*) AS rows,
       COUNT(DISTINCT c.product_id) AS products
FROM recommendations c LEFT JOIN account_regions r ON r.account_num = c.client_id
GROUP BY r.region_code
