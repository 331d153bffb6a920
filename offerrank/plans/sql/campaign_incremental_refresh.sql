{campaign_base}
SELECT * FROM recommendations
