{campaign_base}
, kept AS (
    SELECT client_id, category, line_count FROM category_totals
    WHERE line_count >= 1 AND category IN (SELECT category FROM promoted_categories WHERE category IS NOT NULL)),
scaled AS (
    SELECT client_id, category, line_count::DOUBLE / MAX(line_count) OVER (PARTITION BY client_id) AS affinity
    FROM kept)
SELECT r.region_code, s.category, COUNT(DISTINCT s.client_id) AS clients
FROM scaled s LEFT JOIN account_regions r ON r.account_num = s.client_id
WHERE s.affinity >= 0.5
GROUP BY r.region_code, s.category
