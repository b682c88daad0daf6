-- SHA-256 of each arrival and its sidecar line.
WITH d AS (SELECT event_id, sha256(content) AS checksum,
                  string_split(url_decode(replace(object_key, '+', ' ')), '/') AS parts FROM landing_events)
SELECT event_id, checksum, parts[len(parts)] AS file_name, checksum || '  ' || parts[len(parts)] AS sidecar_line FROM d
