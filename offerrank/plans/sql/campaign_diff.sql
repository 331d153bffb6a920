{campaign_base}
, old AS (
    SELECT client_id, product_id, MIN(score) AS old_score FROM published_offers
    WHERE campaign_id = '2025AUTUMNLIST' GROUP BY client_id, product_id)
SELECT COALESCE(o.client_id, n.client_id) AS client_id, COALESCE(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.client_id IS NULL THEN 'added' WHEN n.client_id IS NULL THEN 'removed' ELSE 'kept' END AS status,
       o.old_score, n.score AS new_score
FROM old o FULL OUTER JOIN recommendations n ON o.client_id = n.client_id AND o.product_id = n.product_id
