-- Catalog export lines to (position, game, status): line 2 is the header, empty lines skipped,
-- quoted fields may hold commas and doubled quotes, empty or missing fields are NULL.
WITH split AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[length(f)] = '"'
                              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
           ) AS fields
    FROM catalog_lines
    WHERE line_no >= 2 AND NOT regexp_matches(line, '^\s*$')
), header AS (
    SELECT list_position(fields, 'Game') AS game_at, list_position(fields, 'Status') AS status_at
    FROM split WHERE line_no = 2
)
SELECT CAST(line_no AS BIGINT) AS position,
       nullif(fields[game_at], '') AS game,
       nullif(fields[status_at], '') AS status
FROM split, header
WHERE line_no > 2
