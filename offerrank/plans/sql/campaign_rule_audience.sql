{campaign_base_rule}
SELECT * FROM recommendations
