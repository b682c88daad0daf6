-- Reference arrivals already in the initial ledger as done with the same checksum.
WITH d AS (SELECT event_id, content, url_decode(replace(object_key, '+', ' ')) AS k FROM landing_events),
p AS (SELECT *, string_split(k, '/') AS parts FROM d),
r AS (SELECT event_id, 'reference/' || parts[3] AS dataset_key, parts[len(parts)] AS file_name, sha256(content) AS checksum
      FROM p WHERE len(parts) >= 7 AND parts[1] = 'landing' AND parts[2] = 'reference' AND NOT ends_with(k, '/'))
SELECT event_id, dataset_key, file_name, checksum,
       EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.dataset_key = r.dataset_key AND l.file_name = r.file_name
               AND l.checksum = r.checksum AND l.status IN ('bronze_done', 'silver_done')) AS is_duplicate
FROM r
