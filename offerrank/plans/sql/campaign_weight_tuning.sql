{campaign_base_learning},
bought AS (
    SELECT DISTINCT invoice_account AS client_id, item_id FROM invoice_lines
    WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND invoice_id IS NOT NULL
      AND invoice_account IN (SELECT client_id FROM audience) AND item_id IN (SELECT item_id FROM promoted)),
weighed AS (
    SELECT w, b.client_id, b.item_id, ROW_NUMBER() OVER (PARTITION BY w, b.client_id ORDER BY
        (w / 10::DOUBLE) * COALESCE(affinity_item, 0.0::DOUBLE) + ((10 - w) / 10::DOUBLE) * COALESCE(affinity_category, 0.0::DOUBLE) DESC, b.item_id) AS rank
    FROM blended b, RANGE(0, 11) AS weights(w)),
hits AS (
    SELECT w, COUNT(*) AS listed, COUNT(o.item_id) AS hits, AVG(rank) FILTER (o.item_id IS NOT NULL) AS mean_rank
    FROM weighed l LEFT JOIN bought o ON o.client_id = l.client_id AND o.item_id = l.item_id WHERE rank <= 96 GROUP BY w)
SELECT (w / 10)::DECIMAL(2,1) AS item_weight, listed, hits, n AS bought, hits / NULLIF(listed, 0) AS precision, hits / NULLIF(n, 0) AS recall, mean_rank
FROM hits, (SELECT COUNT(*) AS n FROM bought)
