-- Entries after 13 preamble lines and a header: text before the first comma of each non-empty line.
WITH l AS (
  SELECT file_id, file_name, unnest(string_split(decode(content), chr(10))) AS line,
         generate_subscripts(string_split(decode(content), chr(10)), 1) AS line_no
  FROM list_files WHERE octet_length(content) > 0)
SELECT file_id, file_name, line_no::BIGINT AS line_no, split_part(line, ',', 1) AS entry
FROM l WHERE line_no > 14 AND length(line) > 0
