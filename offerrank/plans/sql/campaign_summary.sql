{campaign_base}
SELECT (SELECT COUNT(DISTINCT client_code) FROM mailing_list) AS audience_clients,
       (SELECT COUNT(DISTINCT client_id) FROM recommendations) AS listed_clients,
       (SELECT COUNT(*) FROM recommendations) AS rows,
       (SELECT COUNT(DISTINCT product_id) FROM recommendations) AS products,
       (SELECT COUNT(*) FROM promoted) AS promoted_items,
       (SELECT COUNT(*) FROM promoted WHERE item_id NOT IN (SELECT product_id FROM recommendations)) AS unlisted_items
