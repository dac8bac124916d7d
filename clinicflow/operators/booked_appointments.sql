-- The appointments table after the booking requests.
WITH req AS (
  SELECT seq, patientId, doctorId, time, trim(time, ' 	
' || chr(11) || chr(12)) AS t FROM booking_requests
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                    regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) ||
                    coalesce(nullif(regexp_extract(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)', 1), ''), ':00')
                    AS TIMESTAMP)
    END AS parsed_time
  FROM req
)
SELECT id, patient_id, doctor_id, time FROM appointments
UNION ALL
SELECT (SELECT max(id) FROM appointments) + row_number() OVER (ORDER BY seq) AS id,
  patientId AS patient_id, doctorId AS doctor_id, parsed_time AS time
FROM parsed WHERE time IS NULL OR parsed_time IS NOT NULL
