{campaign_base}
SELECT r.client_id, r.item_id AS product_id, r.rank::DOUBLE AS score,
       CASE WHEN r.affinity_item IS NOT NULL AND r.affinity_category IS NOT NULL THEN 'both'
            WHEN r.affinity_item IS NOT NULL THEN 'item' ELSE 'category' END AS signal,
       a.line_count AS item_lines, pc.category, c.line_count AS category_lines
FROM ranked r
LEFT JOIN item_aff a ON a.client_id = r.client_id AND a.item_id = r.item_id
LEFT JOIN promoted_categories pc ON pc.item_id = r.item_id
LEFT JOIN category_aff c ON c.client_id = r.client_id AND c.item_id = r.item_id
WHERE r.rank <= 96
