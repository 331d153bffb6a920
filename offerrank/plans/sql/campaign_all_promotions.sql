-- Every (company, group_id) scored on its own, default window, weights and k.
WITH
promoted AS (SELECT DISTINCT company, group_id, item_id FROM item_group_members),
audience AS (SELECT DISTINCT client_code AS client_id FROM mailing_list),
window_lines AS (
    SELECT invoice_account AS client_id, item_id, invoice_id
    FROM invoice_lines
    WHERE invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
      AND invoice_account IN (SELECT client_id FROM audience)),
promoted_categories AS (
    SELECT p.company, p.group_id, p.item_id, i.category
    FROM promoted p LEFT JOIN inventory_items i ON i.item_id = p.item_id),
item_totals AS (
    SELECT client_id, item_id, COUNT(invoice_id) AS line_count FROM window_lines GROUP BY client_id, item_id),
item_aff AS (
    SELECT p.company, p.group_id, t.client_id, t.item_id,
           t.line_count::DOUBLE / MAX(t.line_count) OVER (PARTITION BY p.company, p.group_id, t.client_id) AS affinity
    FROM item_totals t JOIN promoted p ON p.item_id = t.item_id
    WHERE t.line_count >= 1),
category_totals AS (
    SELECT w.client_id, i.category, COUNT(w.invoice_id) AS line_count
    FROM window_lines w LEFT JOIN inventory_items i ON i.item_id = w.item_id
    GROUP BY w.client_id, i.category),
category_hist AS (
    SELECT pc.company, pc.group_id, pc.item_id, t.client_id, t.line_count
    FROM promoted_categories pc JOIN category_totals t ON t.category = pc.category
    WHERE t.line_count >= 1),
category_aff AS (
    SELECT company, group_id, client_id, item_id,
           line_count::DOUBLE / MAX(line_count) OVER (PARTITION BY company, group_id, client_id) AS affinity
    FROM category_hist),
blended AS (
    SELECT COALESCE(a.company, c.company) AS company, COALESCE(a.group_id, c.group_id) AS group_id,
           COALESCE(a.client_id, c.client_id) AS client_id, COALESCE(a.item_id, c.item_id) AS item_id,
           0.7::DOUBLE * COALESCE(a.affinity, 0.0::DOUBLE) + 0.3::DOUBLE * COALESCE(c.affinity, 0.0::DOUBLE) AS blended_score
    FROM item_aff a FULL OUTER JOIN category_aff c
      ON a.company = c.company AND a.group_id = c.group_id AND a.client_id = c.client_id AND a.item_id = c.item_id),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY company, group_id, client_id
                                 ORDER BY blended_score DESC, item_id ASC) AS rank
    FROM blended)
SELECT company, group_id, client_id, item_id AS product_id, rank::DOUBLE AS score FROM ranked WHERE rank <= 96
