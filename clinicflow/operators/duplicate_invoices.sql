-- Appointments billed more than once.
SELECT appointment_id, count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount,
  min(id) AS first_id, max(id) AS last_id
FROM invoices GROUP BY appointment_id HAVING count(*) >= 2
