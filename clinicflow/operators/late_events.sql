-- Event messages more than five seconds behind the largest earlier clock.
WITH b AS (
  SELECT seq, clock, max(clock) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_clock_before
  FROM appointment_events
)
SELECT seq, clock, max_clock_before, (epoch_us(max_clock_before) - epoch_us(clock)) // 1000 AS lag_ms
FROM b WHERE epoch_us(max_clock_before) - epoch_us(clock) > 5000000
