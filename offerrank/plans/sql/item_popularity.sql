{campaign_base}
SELECT item_id, COUNT(*) FILTER (WHERE line_count >= 1) AS buyers,
       COALESCE(SUM(line_count), 0)::BIGINT AS line_count, SUM(revenue) AS revenue, SUM(qty) AS qty
FROM item_hist GROUP BY item_id
