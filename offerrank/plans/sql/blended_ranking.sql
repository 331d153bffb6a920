{campaign_base}
SELECT client_id, item_id, affinity_item, affinity_category, blended_score, rank FROM ranked
