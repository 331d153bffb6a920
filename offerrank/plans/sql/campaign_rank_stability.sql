WITH old AS (
    SELECT client_id, product_id, MIN(score) AS old FROM published_offers
    WHERE campaign_id = '2025SUMMERLIST' GROUP BY client_id, product_id),
cur AS (
    SELECT client_id, product_id, MIN(score) AS new FROM published_offers
    WHERE campaign_id = '2025AUTUMNLIST' GROUP BY client_id, product_id),
both_sides AS (
    SELECT COALESCE(o.client_id, c.client_id) AS client_id, o.old, c.new
    FROM old o FULL OUTER JOIN cur c ON o.client_id = c.client_id AND o.product_id = c.product_id)
SELECT client_id,
       COUNT(*) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL) AS kept,
       COUNT(*) FILTER (WHERE old IS NULL) AS added,
       COUNT(*) FILTER (WHERE new IS NULL) AS removed,
       COALESCE(SUM(abs(old - new)) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL), 0.0) AS rank_shift
FROM both_sides GROUP BY client_id
