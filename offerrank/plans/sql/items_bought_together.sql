WITH baskets AS (
    SELECT DISTINCT invoice_id, item_id FROM invoice_lines
    WHERE invoice_id IS NOT NULL AND item_id IS NOT NULL
      AND invoice_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'),
sold AS (SELECT item_id, COUNT(*) AS n FROM baskets GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS together
    FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, together, a.n AS baskets_a, b.n AS baskets_b,
       together * (SELECT COUNT(DISTINCT invoice_id) FROM baskets) / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN sold a ON a.item_id = item_a JOIN sold b ON b.item_id = item_b
