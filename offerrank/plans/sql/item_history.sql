{campaign_base}
SELECT item_id, client_id, revenue, line_count, qty FROM item_hist
