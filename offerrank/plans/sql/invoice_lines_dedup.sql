SELECT DISTINCT rec_id, invoice_id, invoice_account, item_id, invoice_date, line_amount, qty, sales_unit, loaded_at
FROM invoice_lines
