SELECT rec_id, SUM(n)::BIGINT AS copies, COUNT(*) = 1 AS identical
FROM (SELECT rec_id, invoice_id, invoice_account, item_id, invoice_date, line_amount, qty, sales_unit, loaded_at,
             COUNT(*) AS n
      FROM invoice_lines GROUP BY ALL) AS v
GROUP BY rec_id HAVING SUM(n) > 1
