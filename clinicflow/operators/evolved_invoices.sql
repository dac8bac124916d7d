-- Invoices in the current layout.
SELECT id, appointment_id, amount, status, pdf_url, patient_id, created_at FROM invoices
