-- Doctors booked more than once for the same time.
SELECT doctor_id, time, count(*) AS bookings, min(id) AS first_id, max(id) AS last_id
FROM appointments WHERE doctor_id IS NOT NULL AND time IS NOT NULL
GROUP BY doctor_id, time HAVING count(*) >= 2
