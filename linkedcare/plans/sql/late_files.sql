-- GP files received more than 30 days after their latest parsable consultation date.
WITH p AS (
  SELECT feed_file, received_at,
         CASE WHEN regexp_full_match(consultation_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN consultation_date END AS s
  FROM gp_feed),
q AS (
  SELECT feed_file, received_at,
         try_strptime(split_part(s, '-', 1) || '-' || split_part(s, '-', 2) || '-20' || split_part(s, '-', 3), '%d-%b-%Y')::DATE AS d20,
         try_strptime(split_part(s, '-', 1) || '-' || split_part(s, '-', 2) || '-19' || split_part(s, '-', 3), '%d-%b-%Y')::DATE AS d19
  FROM p),
r AS (SELECT feed_file, received_at, CASE WHEN d20 <= DATE '2025-07-01' THEN d20 ELSE d19 END AS d FROM q),
f AS (SELECT feed_file, max(d) AS latest_consultation, max(received_at)::DATE AS rd FROM r GROUP BY feed_file)
SELECT feed_file, latest_consultation, (rd - latest_consultation)::INT AS lag_days FROM f
WHERE rd - latest_consultation > 30
