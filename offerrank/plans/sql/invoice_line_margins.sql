WITH prices AS (
    SELECT item_id, valid_from, ANY_VALUE(price) AS price, ANY_VALUE(unit_cost) AS unit_cost FROM item_prices GROUP BY item_id, valid_from)
SELECT l.rec_id, l.invoice_id, l.invoice_account, l.item_id, l.invoice_date, l.line_amount, l.qty,
       p.valid_from, p.price AS list_price, p.unit_cost,
       l.line_amount - l.qty * p.unit_cost AS margin,
       l.line_amount::DOUBLE / NULLIF(l.qty::DOUBLE * p.price::DOUBLE, 0) AS paid_share
FROM invoice_lines l ASOF LEFT JOIN prices p ON l.item_id = p.item_id AND l.invoice_date >= p.valid_from
