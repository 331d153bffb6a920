WITH rec AS (SELECT rec_id, COUNT(*) AS n FROM invoice_lines GROUP BY rec_id),
flags AS (
    SELECT
        COUNT(*) FILTER (WHERE invoice_id IS NULL) AS null_invoice_id,
        COUNT(*) FILTER (WHERE item_id IS NULL) AS null_item_id,
        COUNT(*) FILTER (WHERE line_amount IS NULL) AS null_line_amount,
        COUNT(*) FILTER (WHERE invoice_date <= DATE '1900-12-31') AS placeholder_date,
        (SELECT COALESCE(SUM(n), 0) FROM rec WHERE n > 1)::BIGINT AS repeated_rec_id,
        COUNT(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM inventory_items)) AS unknown_item,
        COUNT(*) FILTER (WHERE item_id IS NOT NULL AND item_id <> upper(trim(item_id))) AS noncanonical_item,
        COUNT(*) FILTER (WHERE qty < 0) AS return_line,
        COUNT(*) FILTER (WHERE qty = 0) AS zero_qty,
        COUNT(*) FILTER (WHERE invoice_date > DATE '1900-12-31'
                           AND loaded_at > invoice_date::TIMESTAMPTZ + INTERVAL 30 DAY) AS late_load
    FROM invoice_lines)
SELECT rule, lines FROM flags UNPIVOT (lines FOR rule IN (
    null_invoice_id, null_item_id, null_line_amount, placeholder_date, repeated_rec_id,
    unknown_item, noncanonical_item, return_line, zero_qty, late_load))
