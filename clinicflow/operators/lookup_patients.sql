-- Patient ids named by update requests, found or not.
SELECT w.id, p.id IS NOT NULL AS found, p.item
FROM (SELECT DISTINCT path_id AS id FROM patient_writes WHERE path_id IS NOT NULL) w
LEFT JOIN patients p ON p.id = w.id
