-- Every 2001-category to 2021-group mapping per category code; unmapped codes give a row of nulls.
WITH c AS (SELECT DISTINCT code FROM code_concepts WHERE code_system = 'urn:example:ethnic-category-2001'),
m AS (SELECT DISTINCT source_code, target_code, equivalence, ordinal FROM concept_maps
      WHERE map_id = 'map/cat2001-to-grp2021')
SELECT c.code AS source_code, m.target_code, m.equivalence, m.ordinal FROM c LEFT JOIN m ON m.source_code = c.code
