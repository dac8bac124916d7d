-- Paid, pending and overdue totals.
SELECT coalesce(sum(amount) FILTER (WHERE status = 'PAID'), 0)::DECIMAL(20,2) AS paid,
  coalesce(sum(amount) FILTER (WHERE status = 'PENDING'), 0)::DECIMAL(20,2) AS pending,
  coalesce(sum(amount) FILTER (WHERE status = 'OVERDUE'), 0)::DECIMAL(20,2) AS overdue
FROM invoices
