{campaign_base}
SELECT client_id, category, revenue, line_count, qty FROM category_totals
