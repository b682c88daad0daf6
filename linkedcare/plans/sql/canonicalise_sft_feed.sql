-- One row per (hospital file, identifier as given): the valid line with the smallest line number.
WITH c AS (
  SELECT row_id, feed_file, line_no,
         CASE WHEN nhs_number IN ('', 'NULL', 'null', 'None') THEN NULL ELSE nhs_number END AS nhs_number,
         CASE WHEN first_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE first_name END AS given_name,
         CASE WHEN last_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE last_name END AS family_name,
         CASE WHEN date_of_birth IN ('', 'NULL', 'null', 'None') THEN NULL ELSE date_of_birth END AS date_of_birth,
         CASE WHEN postcode IN ('', 'NULL', 'null', 'None') THEN NULL ELSE postcode END AS postcode,
         CASE WHEN sex IN ('', 'NULL', 'null', 'None') THEN NULL ELSE sex END AS sex
  FROM sft_feed),
v AS (
  SELECT *, row_number() OVER (PARTITION BY feed_file, nhs_number ORDER BY line_no, row_id) AS rn FROM c
  WHERE trim(nhs_number) != '' AND trim(given_name) != '' AND trim(family_name) != '' AND trim(date_of_birth) != ''
    AND trim(postcode) != '' AND trim(sex) != '')
SELECT feed_file, nhs_number, given_name, family_name, date_of_birth, postcode, sex, row_id AS source_row_id
FROM v WHERE rn = 1
