-- Rejected GP lines per first failing rule.
WITH c AS (
  SELECT row_id,
         CASE WHEN nhs_number IN ('', 'NULL', 'null', 'None') THEN NULL ELSE nhs_number END AS nhs,
         CASE WHEN given_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE given_name END AS given,
         CASE WHEN family_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE family_name END AS family,
         CASE WHEN date_of_birth IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(date_of_birth) END AS dob,
         CASE WHEN sex IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(sex) END AS sex,
         CASE WHEN postcode IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(postcode) END AS pc
  FROM gp_feed),
n AS (SELECT *, regexp_replace(nhs, '\s', '', 'g') AS n FROM c),
d AS (
  SELECT *, (TRY_CAST(substr(n,1,1) AS INT)*10 + TRY_CAST(substr(n,2,1) AS INT)*9 + TRY_CAST(substr(n,3,1) AS INT)*8
           + TRY_CAST(substr(n,4,1) AS INT)*7 + TRY_CAST(substr(n,5,1) AS INT)*6 + TRY_CAST(substr(n,6,1) AS INT)*5
           + TRY_CAST(substr(n,7,1) AS INT)*4 + TRY_CAST(substr(n,8,1) AS INT)*3 + TRY_CAST(substr(n,9,1) AS INT)*2) % 11 AS r
  FROM n),
v AS (
  SELECT row_id,
    CASE
      WHEN NOT coalesce(regexp_full_match(n, '[0-9]{10}') AND r != 1
                        AND (CASE WHEN r = 0 THEN 0 ELSE 11 - r END) = TRY_CAST(substr(n,10,1) AS INT), false)
        THEN 'Invalid NHS Number'
      WHEN given IS NULL OR trim(given) = '' THEN 'Invalid Given Name'
      WHEN family IS NULL OR trim(family) = '' THEN 'Invalid Family Name'
      WHEN dob IS NULL OR NOT regexp_full_match(dob, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
           OR try_strptime(dob, '%d-%b-%y') IS NULL THEN 'Invalid Date of Birth'
      WHEN sex IS NULL OR sex NOT IN ('Male', 'Female', 'Indeterminate') THEN 'Invalid Gender'
      WHEN pc IS NULL OR NOT regexp_full_match(upper(pc), '[A-Z]{1,2}[0-9]{1,2}[A-Z]? *[0-9][A-Z]{2}') THEN 'Invalid Postcode'
    END AS error
  FROM d)
SELECT error, count(*) AS rows FROM v WHERE error IS NOT NULL GROUP BY error
