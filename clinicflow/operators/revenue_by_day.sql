-- Daily billing totals by UTC creation date.
SELECT DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS day,
  count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(20,2) AS billed,
  coalesce(sum(amount) FILTER (WHERE status = 'PAID'), 0)::DECIMAL(20,2) AS paid,
  coalesce(sum(amount) FILTER (WHERE status = 'PENDING'), 0)::DECIMAL(20,2) AS pending,
  coalesce(sum(amount) FILTER (WHERE status = 'OVERDUE'), 0)::DECIMAL(20,2) AS overdue
FROM invoices GROUP BY 1
