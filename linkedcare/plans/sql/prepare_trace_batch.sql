-- Trace requests for unverified, untraced, unambiguous patients with enough details to trace.
WITH c AS (
  SELECT * FROM patient_index i
  WHERE NOT verified AND NOT EXISTS (SELECT 1 FROM trace_status t WHERE t.patient_id = i.patient_id)),
u AS (SELECT * FROM c WHERE patient_id IN (SELECT patient_id FROM c GROUP BY patient_id HAVING count(*) = 1))
SELECT CAST(patient_id AS VARCHAR) AS UNIQUE_REFERENCE, nhs_number AS NHS_NO, family_name AS FAMILY_NAME,
       given_name AS GIVEN_NAME, sex AS GENDER, date_of_birth AS DATE_OF_BIRTH, postcode AS POSTCODE
FROM u
WHERE (nhs_number IS NOT NULL AND date_of_birth IS NOT NULL)
   OR (date_of_birth IS NOT NULL AND postcode IS NOT NULL AND given_name IS NOT NULL AND family_name IS NOT NULL
       AND sex IS NOT NULL)
