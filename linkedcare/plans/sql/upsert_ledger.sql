-- The ledger merged with the latest non-empty reference arrival per key.
WITH d AS (SELECT event_id, event_time, content, url_decode(replace(object_key, '+', ' ')) AS k FROM landing_events),
p AS (SELECT *, string_split(k, '/') AS parts FROM d),
r AS (SELECT event_id, event_time, 'reference/' || parts[3] AS dataset_key, parts[len(parts)] AS file_name,
             sha256(content) AS checksum
      FROM p WHERE len(parts) >= 7 AND parts[1] = 'landing' AND parts[2] = 'reference' AND NOT ends_with(k, '/')
        AND octet_length(content) > 0),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY dataset_key, file_name
                                                      ORDER BY event_time DESC, event_id DESC) = 1),
l AS (SELECT DISTINCT dataset_key, file_name, checksum, status, ingested_at, rows_bronze FROM ingest_ledger)
SELECT coalesce(l.dataset_key, latest.dataset_key) AS dataset_key, coalesce(l.file_name, latest.file_name) AS file_name,
       CASE WHEN latest.dataset_key IS NOT NULL THEN latest.checksum ELSE l.checksum END AS checksum,
       CASE WHEN latest.dataset_key IS NOT NULL THEN 'bronze_done' ELSE l.status END AS status,
       CASE WHEN latest.dataset_key IS NOT NULL THEN latest.event_time ELSE l.ingested_at END AS ingested_at,
       l.rows_bronze
FROM l FULL OUTER JOIN latest ON l.dataset_key = latest.dataset_key AND l.file_name = latest.file_name
