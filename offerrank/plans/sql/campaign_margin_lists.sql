{campaign_base},
prices AS (
    SELECT DISTINCT item_id, price, unit_cost FROM item_prices
    WHERE valid_from <= DATE '2025-12-31'
    QUALIFY RANK() OVER (PARTITION BY item_id ORDER BY valid_from DESC) = 1),
weighed AS (
    SELECT client_id, b.item_id, price,
           blended_score * COALESCE((price - unit_cost)::DOUBLE / NULLIF(price, 0)::DOUBLE, 0) AS worth
    FROM blended b LEFT JOIN prices p ON p.item_id = b.item_id)
SELECT client_id, item_id AS product_id, '2026CLEARANCELIST' AS campaign_id, price,
       ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY worth DESC, item_id)::DOUBLE AS score,
       0::INTEGER AS sent, NULL::VARCHAR AS unit
FROM weighed QUALIFY score <= 96
