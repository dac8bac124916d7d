-- Booking event messages billing turns into invoices.
WITH src AS (
  SELECT seq, clock, value,
    CASE WHEN value IS NULL OR length(value) = 0 THEN NULL
         WHEN json_valid(value) THEN value
         ELSE list_first(list_filter(
           list_transform(range(1, length(value) + 1), lambda i: left(value, i::INTEGER)),
           lambda p: right(p, 1) = '}' AND json_valid(p)))
    END AS doc
  FROM appointment_events
), cls AS (
  SELECT seq, clock, value, doc,
    CASE WHEN value IS NULL OR length(value) = 0 THEN 'empty'
         WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(doc, '$.event') IS NULL OR json_type(doc, '$.appointmentId') IS NULL
           OR json_type(doc, '$.patientId') IS NULL OR json_type(doc, '$.doctorId') IS NULL
           OR json_type(doc, '$.time') IS NULL THEN 'missing_key'
    END AS reason
  FROM src
), billable AS (
  SELECT seq, clock, value, doc,
    CASE json_type(doc, '$.appointmentId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.appointmentId')
      WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN json_extract(doc, '$.appointmentId')::VARCHAR
      WHEN 'ARRAY' THEN json_extract(doc, '$.appointmentId')::VARCHAR
      ELSE json_extract(doc, '$.appointmentId')::VARCHAR END AS appointment_id,
    CASE json_type(doc, '$.patientId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.patientId')
      WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN json_extract(doc, '$.patientId')::VARCHAR
      WHEN 'ARRAY' THEN json_extract(doc, '$.patientId')::VARCHAR
      ELSE json_extract(doc, '$.patientId')::VARCHAR END AS patient_id,
    CASE json_type(doc, '$.doctorId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.doctorId')
      WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN json_extract(doc, '$.doctorId')::VARCHAR
      WHEN 'ARRAY' THEN json_extract(doc, '$.doctorId')::VARCHAR
      ELSE json_extract(doc, '$.doctorId')::VARCHAR END AS doctor_text
  FROM cls
  WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.event') = 'VARCHAR'
    AND json_extract_string(doc, '$.event') = 'AppointmentCreated'
), lead AS (
  SELECT *,
    regexp_extract(doctor_text, '^\s*([+-]?)(0[xX][0-9a-fA-F]*|[0-9]*)', 1) AS sgn,
    regexp_extract(doctor_text, '^\s*([+-]?)(0[xX][0-9a-fA-F]*|[0-9]*)', 2) AS tok
  FROM billable
), num AS (
  SELECT *,
    CASE WHEN lower(left(tok, 2)) = '0x' THEN
           CASE WHEN length(tok) > 2 THEN (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * try_cast(('0x' || substr(tok, 3)) AS HUGEINT) END
         WHEN length(tok) > 0 THEN (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * try_cast(tok AS HUGEINT)
    END AS n
  FROM lead
), priced AS (
  SELECT *, 50 + 10 * (CASE WHEN n IS NULL OR n = 0 THEN 1 ELSE n END) AS raw_amount FROM num
)
SELECT seq, clock, value FROM billable
