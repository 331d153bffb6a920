{campaign_base_as_of}
SELECT * FROM recommendations
