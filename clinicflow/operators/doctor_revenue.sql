-- Invoices matched to appointments, summed per appointment doctor.
SELECT a.doctor_id, count(*) AS invoices, coalesce(sum(i.amount), 0)::DECIMAL(20,2) AS billed,
  coalesce(sum(i.amount) FILTER (WHERE i.status = 'PAID'), 0)::DECIMAL(20,2) AS paid
FROM invoices i JOIN appointments a ON i.appointment_id = a.id::VARCHAR
GROUP BY a.doctor_id
