{campaign_base}
, kept AS (
    SELECT client_id, category, line_count FROM category_totals
    WHERE line_count >= 1 AND category IN (SELECT category FROM promoted_categories WHERE category IS NOT NULL))
SELECT client_id, category, line_count,
       line_count::DOUBLE / MAX(line_count) OVER (PARTITION BY client_id) AS affinity
FROM kept
