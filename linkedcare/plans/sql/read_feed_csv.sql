-- GP lines with the four null tokens turned into nulls, and a completeness flag.
SELECT row_id, feed_file, line_no,
       CASE WHEN nhs_number IN ('', 'NULL', 'null', 'None') THEN NULL ELSE nhs_number END AS nhs_number,
       CASE WHEN given_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE given_name END AS given_name,
       CASE WHEN date_of_birth IN ('', 'NULL', 'null', 'None') THEN NULL ELSE date_of_birth END AS date_of_birth,
       CASE WHEN weight_kg IN ('', 'NULL', 'null', 'None') THEN NULL ELSE weight_kg END AS weight_kg,
       CASE WHEN user_type IN ('', 'NULL', 'null', 'None') THEN NULL ELSE user_type END AS user_type,
       (nhs_number IS NOT NULL AND given_name IS NOT NULL AND family_name IS NOT NULL AND date_of_birth IS NOT NULL
        AND postcode IS NOT NULL AND address_line IS NOT NULL AND sex IS NOT NULL AND height_cm IS NOT NULL
        AND height_unit IS NOT NULL AND height_observation_time IS NOT NULL AND weight_kg IS NOT NULL
        AND weight_unit IS NOT NULL AND weight_observation_time IS NOT NULL AND consultation_id IS NOT NULL
        AND consultation_date IS NOT NULL AND consultation_time IS NOT NULL AND consultation_type IS NOT NULL
        AND user_type IS NOT NULL) AS complete
FROM gp_feed
