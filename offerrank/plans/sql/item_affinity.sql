{campaign_base}
SELECT client_id, item_id, revenue, line_count, affinity FROM item_aff
