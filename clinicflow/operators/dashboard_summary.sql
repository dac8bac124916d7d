-- The dashboard's headline row.
SELECT (SELECT count(*) FROM patients) AS patients, (SELECT count(*) FROM appointments) AS appointments,
  (SELECT coalesce(sum(amount), 0) FROM invoices)::DECIMAL(20,2) AS revenue
