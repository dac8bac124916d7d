-- First failing reason of each booking form post.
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
), r AS (
  SELECT seq,
    CASE WHEN patientId IS NULL OR patientId = '' THEN 'missing_patient'
         WHEN doctorId IS NULL OR doctorId = '' THEN 'missing_doctor'
         WHEN time IS NULL OR time = '' THEN 'missing_time'
         WHEN parsed_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed
)
SELECT seq, reason IS NULL AS valid, reason FROM r
