-- Appointments as the schedule view shows them.
SELECT id, patient_id, doctor_id, strftime(time, '%Y-%m-%d') AS date, strftime(time, '%H:%M') AS time_of_day,
  'Confirmed' AS status
FROM appointments
