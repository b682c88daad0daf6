-- Unverified index patients without a trace-status row.
SELECT patient_id, nhs_number, date_of_birth, postcode FROM patient_index i
WHERE NOT verified AND NOT EXISTS (SELECT 1 FROM trace_status t WHERE t.patient_id = i.patient_id)
