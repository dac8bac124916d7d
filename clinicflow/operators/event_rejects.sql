-- Booking event messages that parsing drops, with the reason.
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
)
SELECT seq, value, reason FROM cls WHERE reason IS NOT NULL
