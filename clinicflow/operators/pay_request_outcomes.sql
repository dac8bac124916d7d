-- What each pay request did.
SELECT r.seq, r.invoice_id,
  CASE WHEN i.id IS NULL THEN 'unknown'
       WHEN r.seq <> min(r.seq) OVER (PARTITION BY r.invoice_id) THEN 'repeat'
       WHEN i.status = 'PAID' THEN 'already_paid'
       ELSE 'paid' END AS outcome
FROM pay_requests r LEFT JOIN invoices i ON i.id = r.invoice_id
