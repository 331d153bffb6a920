{campaign_base}
SELECT client_id, COUNT(DISTINCT product_id) AS product_count,
       quantile_cont(score, 0.25) AS score_25th, quantile_cont(score, 0.5) AS score_50th,
       quantile_cont(score, 0.75) AS score_75th
FROM recommendations GROUP BY client_id
