-- Age at 2025-07-01 from dd-Mon-yy birth dates, century chosen so the date is not after that day.
WITH p AS (
  SELECT row_id,
         CASE WHEN date_of_birth IN ('', 'NULL', 'null', 'None') OR NOT regexp_full_match(date_of_birth, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
              THEN NULL ELSE date_of_birth END AS s
  FROM gp_feed),
q AS (
  SELECT row_id,
         try_strptime(split_part(s, '-', 1) || '-' || split_part(s, '-', 2) || '-20' || split_part(s, '-', 3), '%d-%b-%Y')::DATE AS d20,
         try_strptime(split_part(s, '-', 1) || '-' || split_part(s, '-', 2) || '-19' || split_part(s, '-', 3), '%d-%b-%Y')::DATE AS d19
  FROM p),
r AS (SELECT row_id, CASE WHEN d20 <= DATE '2025-07-01' THEN d20 ELSE d19 END AS dob FROM q)
SELECT row_id,
       (2025 - year(dob) - CASE WHEN 7 < month(dob) OR (7 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END)::INT AS age_years,
       (2025 - year(dob) - CASE WHEN 7 < month(dob) OR (7 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END) >= 18 AS is_adult
FROM r
