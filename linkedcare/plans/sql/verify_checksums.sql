-- Each list file's sidecar digest against the SHA-256 of its content; a run is ok when all its files are.
WITH f AS (
  SELECT file_id, batch_folder,
         CASE WHEN sidecar IS NULL THEN NULL ELSE lower(regexp_extract(sidecar, '^\s*(\S*)', 1)) END AS expected,
         sha256(content) AS actual, octet_length(content) > 0 AS non_empty
  FROM list_files),
k AS (SELECT *, coalesce(expected = actual, false) AS ok FROM f)
SELECT file_id, batch_folder, expected, actual, ok,
       bool_and(ok AND non_empty) OVER (PARTITION BY batch_folder) AS run_ok
FROM k
