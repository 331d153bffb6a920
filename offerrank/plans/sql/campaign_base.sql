-- Shared definitions for the campaign results under the default parameters:
-- company 'nor', group '2025CLEARANCE', invoice dates 2018-01-01..2025-12-31,
-- weights 0.7 (item) and 0.3 (category), lists of 96, campaign '2026CLEARANCELIST'.
WITH
promoted AS (
    SELECT DISTINCT item_id FROM item_group_members
    WHERE company = 'nor' AND group_id = '2025CLEARANCE'),
audience AS (SELECT DISTINCT client_code AS client_id FROM mailing_list),
window_lines AS (
    SELECT invoice_account AS client_id, item_id, invoice_id, line_amount, qty
    FROM invoice_lines
    WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND invoice_account IN (SELECT client_id FROM audience)),
promoted_categories AS (
    SELECT p.item_id, i.category FROM promoted p LEFT JOIN inventory_items i ON i.item_id = p.item_id),
item_totals AS (
    SELECT client_id, item_id, SUM(line_amount) AS revenue, COUNT(invoice_id) AS line_count, SUM(qty) AS qty
    FROM window_lines WHERE item_id IN (SELECT item_id FROM promoted) GROUP BY client_id, item_id),
item_hist AS (
    SELECT p.item_id, t.client_id, t.revenue, t.line_count, t.qty
    FROM promoted p LEFT JOIN item_totals t ON t.item_id = p.item_id),
category_totals AS (
    SELECT w.client_id, i.category, SUM(w.line_amount) AS revenue, COUNT(w.invoice_id) AS line_count, SUM(w.qty) AS qty
    FROM window_lines w LEFT JOIN inventory_items i ON i.item_id = w.item_id
    GROUP BY w.client_id, i.category),
category_hist AS (
    SELECT pc.item_id, pc.category, t.client_id, t.revenue, t.line_count, t.qty
    FROM promoted_categories pc LEFT JOIN category_totals t ON t.category = pc.category),
item_aff AS (
    SELECT client_id, item_id, revenue, line_count,
           line_count::DOUBLE / MAX(line_count) OVER (PARTITION BY client_id) AS affinity
    FROM item_hist WHERE line_count >= 1),
category_aff AS (
    SELECT client_id, item_id, category, revenue, line_count,
           line_count::DOUBLE / MAX(line_count) OVER (PARTITION BY client_id) AS affinity
    FROM category_hist WHERE line_count >= 1),
blended AS (
    SELECT COALESCE(a.client_id, c.client_id) AS client_id, COALESCE(a.item_id, c.item_id) AS item_id,
           a.affinity AS affinity_item, c.affinity AS affinity_category,
           a.revenue AS revenue_item, c.revenue AS revenue_category,
           0.7::DOUBLE * COALESCE(a.affinity, 0.0::DOUBLE) + 0.3::DOUBLE * COALESCE(c.affinity, 0.0::DOUBLE) AS blended_score
    FROM item_aff a FULL OUTER JOIN category_aff c ON a.client_id = c.client_id AND a.item_id = c.item_id),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY blended_score DESC, item_id ASC) AS rank
    FROM blended),
recommendations AS (
    SELECT client_id, item_id AS product_id, '2026CLEARANCELIST' AS campaign_id, NULL::DECIMAL(18,2) AS price,
           rank::DOUBLE AS score, 0::INTEGER AS sent, NULL::VARCHAR AS unit
    FROM ranked WHERE rank <= 96)
