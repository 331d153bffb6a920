WITH mailed AS (
    SELECT campaign_id, client_id, CAST(MIN(sent_at) AS DATE) AS day FROM campaign_sends GROUP BY ALL),
offers AS (
    SELECT DISTINCT campaign_id, client_id, product_id, day FROM published_offers JOIN mailed USING (campaign_id, client_id)),
answers AS (
    SELECT o.*, l.line_amount FROM offers o JOIN invoice_lines l
    ON l.invoice_account = o.client_id AND l.item_id = o.product_id AND l.invoice_id IS NOT NULL
       AND l.invoice_date >= o.day AND l.invoice_date <= o.day + 30),
listed AS (SELECT campaign_id, COUNT(DISTINCT client_id) AS clients, COUNT(*) AS offers FROM offers GROUP BY ALL),
answered AS (
    SELECT campaign_id, COUNT(DISTINCT client_id) AS buyers, COUNT(DISTINCT (client_id, product_id)) AS bought,
           COUNT(*) AS lines, SUM(line_amount) AS revenue
    FROM answers GROUP BY ALL)
SELECT campaign_id, COALESCE(clients, 0), COALESCE(offers, 0), COALESCE(buyers, 0) AS buyers, COALESCE(bought, 0) AS bought,
       COALESCE(lines, 0) AS lines, revenue, COALESCE(a.buyers, 0) / clients AS response_rate
FROM (SELECT DISTINCT campaign_id FROM published_offers) LEFT JOIN listed USING (campaign_id) LEFT JOIN answered a USING (campaign_id)
