-- Appointments no invoice refers to.
SELECT id, patient_id, doctor_id, time FROM appointments a
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.appointment_id = a.id::VARCHAR)
