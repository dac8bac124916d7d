-- One activity line per stored patient.
SELECT p.id,
  (SELECT count(*) FROM appointments a WHERE a.patient_id = p.id) AS appointments,
  (SELECT count(*) FROM invoices i WHERE i.patient_id = p.id) AS invoices,
  (SELECT coalesce(sum(i.amount), 0) FROM invoices i WHERE i.patient_id = p.id)::DECIMAL(20,2) AS billed,
  (SELECT max(a.time) FROM appointments a WHERE a.patient_id = p.id) AS last_visit
FROM patients p
