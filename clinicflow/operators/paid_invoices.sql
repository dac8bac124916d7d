-- Invoices after the pay requests: every named invoice is PAID.
SELECT id, appointment_id, amount,
  CASE WHEN id IN (SELECT invoice_id FROM pay_requests) THEN 'PAID' ELSE status END AS status,
  pdf_url, patient_id, created_at
FROM invoices
