-- Stored appointments.
SELECT count(*) AS appointments FROM appointments
