-- Stored patients.
SELECT count(*) AS patients FROM patients
