-- Created booking events per UTC clock minute.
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
), parsed AS (
  SELECT seq, clock,
    CASE json_type(doc, '$.event') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.event')
      WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
      ELSE json_extract(doc, '$.event')::VARCHAR END AS event,
    CASE json_type(doc, '$.appointmentId')
      WHEN 'BIGINT' THEN json_extract(doc, '$.appointmentId')::BIGINT
      WHEN 'UBIGINT' THEN coalesce(try_cast(json_extract(doc, '$.appointmentId')::VARCHAR AS BIGINT), 0)
      WHEN 'DOUBLE' THEN coalesce(try_cast(trunc(json_extract(doc, '$.appointmentId')::DOUBLE) AS BIGINT), 0)
      WHEN 'VARCHAR' THEN coalesce(
        try_cast(trim(json_extract_string(doc, '$.appointmentId')) AS BIGINT),
        try_cast(trunc(try_cast(trim(json_extract_string(doc, '$.appointmentId')) AS DOUBLE)) AS BIGINT), 0)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(doc, '$.appointmentId')::BOOLEAN THEN 1 ELSE 0 END
      ELSE 0 END AS appointment_id,
    CASE json_type(doc, '$.patientId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.patientId')
      WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
      ELSE json_extract(doc, '$.patientId')::VARCHAR END AS patient_id,
    CASE json_type(doc, '$.doctorId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.doctorId')
      WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
      ELSE json_extract(doc, '$.doctorId')::VARCHAR END AS doctor_id,
    CASE json_type(doc, '$.time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.time')
      WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
      ELSE json_extract(doc, '$.time')::VARCHAR END AS time
  FROM cls WHERE reason IS NULL
)
SELECT make_timestamptz((epoch_us(clock) // 60000000) * 60000000) AS minute_start, count(*) AS bookings
FROM parsed WHERE event = 'AppointmentCreated' GROUP BY 1
