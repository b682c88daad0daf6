-- Closure of parent links: every ancestor of every concept with its distance (itself at 0).
WITH RECURSIVE c AS (SELECT DISTINCT code_system, code, parent_code FROM code_concepts),
walk(code_system, code, ancestor, distance, next_code) AS (
  SELECT code_system, code, code, 0, parent_code FROM c
  UNION ALL
  SELECT w.code_system, w.code, w.next_code, w.distance + 1, p.parent_code
  FROM walk w LEFT JOIN c p ON p.code_system = w.code_system AND p.code = w.next_code
  WHERE w.next_code IS NOT NULL)
SELECT DISTINCT code_system, code, ancestor, distance::INT AS distance FROM walk
