-- Per GP file: lines, and lines equal (null-safe) to an earlier line of the file.
WITH g AS (
  SELECT feed_file, count(*) AS n FROM gp_feed
  GROUP BY feed_file, nhs_number, given_name, family_name, date_of_birth, postcode, address_line, sex, height_cm,
           height_unit, height_observation_time, weight_kg, weight_unit, weight_observation_time, consultation_id,
           consultation_date, consultation_time, consultation_type, user_type)
SELECT feed_file, sum(n)::BIGINT AS lines, sum(n - 1)::BIGINT AS repeats FROM g GROUP BY feed_file
