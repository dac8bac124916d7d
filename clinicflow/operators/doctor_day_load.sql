-- Appointments per doctor and day.
SELECT doctor_id, time::DATE AS day, count(*) AS appointments, min(time) AS first_time, max(time) AS last_time
FROM appointments WHERE time IS NOT NULL GROUP BY doctor_id, time::DATE
