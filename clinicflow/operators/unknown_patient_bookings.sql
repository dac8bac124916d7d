-- Appointments whose patient id names no stored patient.
SELECT id, patient_id, CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM appointments a
WHERE patient_id IS NULL OR patient_id = '' OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = a.patient_id)
