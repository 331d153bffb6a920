SELECT client_id, product_id, campaign_id, price, score, sent, unit FROM published_offers
