{campaign_base}
SELECT item_id, category, client_id, revenue, line_count, qty FROM category_hist
