-- The anchored one-hour booking windows.
WITH RECURSIVE src AS (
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
), clocked AS (
  SELECT seq, reason, max(epoch_us(clock) // 1000) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS now FROM cls
), e AS (
  SELECT seq, now FROM clocked WHERE reason IS NULL
), a(ws) AS (
  SELECT min(now) FROM e
  UNION ALL
  SELECT (SELECT min(now) FROM e WHERE e.now > a.ws + 3600000) FROM a WHERE a.ws IS NOT NULL
), j AS (
  SELECT e.seq, e.now, w.ws FROM e ASOF JOIN (SELECT ws FROM a WHERE ws IS NOT NULL) w ON e.now >= w.ws
), m AS (
  SELECT seq,
    row_number() OVER (ORDER BY seq) AS total_events,
    ws AS window_start,
    now AS window_end,
    row_number() OVER (PARTITION BY ws ORDER BY seq) AS window_count
  FROM j
)
SELECT window_start, max(window_end) AS window_end, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq
FROM m GROUP BY window_start
