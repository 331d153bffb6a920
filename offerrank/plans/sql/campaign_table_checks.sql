WITH pairs AS (SELECT campaign_id, client_id, product_id, COUNT(*) AS n FROM published_offers GROUP BY ALL),
clients AS (
    SELECT campaign_id, client_id, COUNT(*) AS rows, COUNT(DISTINCT product_id) AS products,
           COUNT(DISTINCT score) AS scores, MIN(score) AS lo, MAX(score) AS hi,
           BOOL_AND(score = floor(score)) AS whole, BOOL_OR(sent = 1) AS sent_any
    FROM published_offers GROUP BY campaign_id, client_id)
SELECT c.campaign_id, SUM(c.rows)::BIGINT AS rows,
       (SELECT COUNT(*) FROM pairs p WHERE p.campaign_id = c.campaign_id AND p.n > 1) AS repeated_pairs,
       COUNT(*) AS clients,
       COUNT(*) FILTER (WHERE products > 96) AS long_lists,
       COUNT(*) FILTER (WHERE NOT (whole AND lo = 1 AND hi = scores)) AS gapped_lists,
       COUNT(*) FILTER (WHERE sent_any) AS sent_clients
FROM clients c GROUP BY c.campaign_id
