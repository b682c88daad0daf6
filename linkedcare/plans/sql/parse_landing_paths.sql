-- Decoded landing keys and the paths derived for reference files.
WITH d AS (SELECT event_id, url_decode(replace(object_key, '+', ' ')) AS decoded_key FROM landing_events),
p AS (SELECT *, string_split(decoded_key, '/') AS parts FROM d),
r AS (SELECT *, coalesce(len(parts) >= 7 AND parts[1] = 'landing' AND parts[2] = 'reference'
                         AND NOT ends_with(decoded_key, '/'), false) AS is_reference FROM p)
SELECT event_id, decoded_key, is_reference,
       CASE WHEN is_reference THEN 'reference/' || parts[3] END AS dataset_key,
       CASE WHEN is_reference THEN parts[len(parts)] END AS file_name,
       CASE WHEN is_reference THEN 'bronze/' || array_to_string(parts[2:], '/') END AS bronze_key
FROM r
