-- Billed amount over every invoice.
SELECT coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue FROM invoices
