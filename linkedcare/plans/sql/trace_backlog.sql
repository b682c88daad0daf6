-- Unverified patients per creation month and trace state.
SELECT date_trunc('month', i.created_at)::DATE AS month,
       CASE WHEN t.patient_id IS NULL THEN 'untraced' WHEN t.completed_at IS NULL THEN 'submitted' ELSE 'completed' END AS state,
       count(*) AS patients
FROM patient_index i LEFT JOIN (SELECT DISTINCT patient_id, completed_at FROM trace_status) t ON t.patient_id = i.patient_id
WHERE NOT i.verified GROUP BY ALL
