{campaign_base}
SELECT 'item' AS report, product_id AS key_id, COUNT(DISTINCT client_id) AS distinct_count,
       quantile_cont(score, 0.25) AS score_25th, quantile_cont(score, 0.5) AS score_50th,
       quantile_cont(score, 0.75) AS score_75th
FROM recommendations GROUP BY product_id
UNION ALL
SELECT 'client', client_id, COUNT(DISTINCT product_id),
       quantile_cont(score, 0.25), quantile_cont(score, 0.5), quantile_cont(score, 0.75)
FROM recommendations GROUP BY client_id
