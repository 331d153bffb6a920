SELECT rec_id, invoice_id, invoice_account, item_id, invoice_date, line_amount, qty, sales_unit, loaded_at
FROM invoice_lines
WHERE invoice_account IS NOT NULL AND item_id IS NOT NULL AND line_amount IS NOT NULL
  AND invoice_date > DATE '1900-12-31'
