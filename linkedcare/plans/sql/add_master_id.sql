-- Salted SHA-256 of valid whitespace-free identifiers of hospital lines.
WITH n AS (SELECT row_id, regexp_replace(nhs_number, '\s', '', 'g') AS n FROM sft_feed),
d AS (
  SELECT *, (TRY_CAST(substr(n,1,1) AS INT)*10 + TRY_CAST(substr(n,2,1) AS INT)*9 + TRY_CAST(substr(n,3,1) AS INT)*8
           + TRY_CAST(substr(n,4,1) AS INT)*7 + TRY_CAST(substr(n,5,1) AS INT)*6 + TRY_CAST(substr(n,6,1) AS INT)*5
           + TRY_CAST(substr(n,7,1) AS INT)*4 + TRY_CAST(substr(n,8,1) AS INT)*3 + TRY_CAST(substr(n,9,1) AS INT)*2) % 11 AS r
  FROM n)
SELECT row_id,
       CASE WHEN coalesce(regexp_full_match(n, '[0-9]{10}') AND r != 1
                          AND (CASE WHEN r = 0 THEN 0 ELSE 11 - r END) = TRY_CAST(substr(n,10,1) AS INT), false)
            THEN sha256(n || 'example-salt') END AS master_id
FROM d
