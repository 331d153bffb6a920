{campaign_base}
SELECT client_id, item_id, blended_score, rank FROM ranked WHERE rank <= 3
