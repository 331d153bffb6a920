{campaign_base}
SELECT client_id, item_id, category, revenue, line_count, affinity FROM category_aff
