{campaign_base},
lapsed AS (
    SELECT l.invoice_account AS client_id, i.category
    FROM invoice_lines l JOIN inventory_items i ON i.item_id = l.item_id
    WHERE l.invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND l.invoice_id IS NOT NULL
      AND l.invoice_account IN (SELECT client_id FROM audience)
      AND i.category IN (SELECT category FROM promoted_categories WHERE category IS NOT NULL)
    GROUP BY 1, 2
    HAVING MAX(l.invoice_date) < DATE '2025-07-01'),
win_back AS (
    SELECT b.client_id, b.item_id,
           ROW_NUMBER() OVER (PARTITION BY b.client_id ORDER BY b.blended_score DESC, b.item_id ASC) AS rank
    FROM blended b
    JOIN promoted_categories pc ON pc.item_id = b.item_id
    JOIN lapsed x ON x.client_id = b.client_id AND x.category = pc.category)
SELECT client_id, item_id AS product_id, '2026CLEARANCELIST' AS campaign_id, NULL::DECIMAL(18,2) AS price,
       rank::DOUBLE AS score, 0::INTEGER AS sent, NULL::VARCHAR AS unit
FROM win_back WHERE rank <= 96
