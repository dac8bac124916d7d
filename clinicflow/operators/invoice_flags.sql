-- Which invoices can be paid and which have a document.
SELECT id, coalesce(status = 'PENDING', false) AS payable,
  (pdf_url IS NOT NULL AND length(pdf_url) > 0) AS document_ready
FROM invoices
