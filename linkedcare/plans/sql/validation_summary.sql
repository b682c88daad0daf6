-- Per-file and total validation counts of hospital lines.
WITH c AS (
  SELECT feed_file,
         CASE WHEN nhs_number IN ('', 'NULL', 'null', 'None') THEN NULL ELSE nhs_number END AS nhs,
         CASE WHEN first_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE first_name END AS given,
         CASE WHEN last_name IN ('', 'NULL', 'null', 'None') THEN NULL ELSE last_name END AS family,
         CASE WHEN date_of_birth IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(date_of_birth) END AS dob,
         CASE WHEN sex IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(sex) END AS sex,
         CASE WHEN postcode IN ('', 'NULL', 'null', 'None') THEN NULL ELSE trim(postcode) END AS pc
  FROM sft_feed),
n AS (SELECT *, regexp_replace(nhs, '\s', '', 'g') AS n FROM c),
d AS (
  SELECT *, (TRY_CAST(substr(n,1,1) AS INT)*10 + TRY_CAST(substr(n,2,1) AS INT)*9 + TRY_CAST(substr(n,3,1) AS INT)*8
           + TRY_CAST(substr(n,4,1) AS INT)*7 + TRY_CAST(substr(n,5,1) AS INT)*6 + TRY_CAST(substr(n,6,1) AS INT)*5
           + TRY_CAST(substr(n,7,1) AS INT)*4 + TRY_CAST(substr(n,8,1) AS INT)*3 + TRY_CAST(substr(n,9,1) AS INT)*2) % 11 AS r
  FROM n),
v AS (
  SELECT feed_file,
    coalesce(regexp_full_match(n, '[0-9]{10}') AND r != 1
             AND (CASE WHEN r = 0 THEN 0 ELSE 11 - r END) = TRY_CAST(substr(n,10,1) AS INT), false)
    AND coalesce(trim(given) != '', false) AND coalesce(trim(family) != '', false)
    AND coalesce(regexp_full_match(dob, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false)
    AND coalesce(sex IN ('1', '2', '9'), false)
    AND coalesce(regexp_full_match(upper(pc), '[A-Z]{1,2}[0-9]{1,2}[A-Z]? *[0-9][A-Z]{2}'), false) AS ok
  FROM d)
SELECT feed_file, count(*) AS input_rows, count(*) FILTER (WHERE ok) AS valid_rows,
       count(*) - count(*) FILTER (WHERE ok) AS invalid_rows, count(*) FILTER (WHERE ok) AS pseudonymised_rows,
       count(DISTINCT feed_file) AS files_processed
FROM v GROUP BY ROLLUP (feed_file)
