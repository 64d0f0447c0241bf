WITH split AS (
    SELECT file_id, source_path,
           regexp_split_to_array(regexp_replace(body, '\A\x{FEFF}', ''), '\r\n|\r|\n') AS lines
    FROM name_gender_files
),
lines AS (
    SELECT file_id, source_path, generate_subscripts(lines, 1) AS number, unnest(lines) AS line
    FROM split
)
SELECT file_id, source_path, line,
       line SIMILAR TO '("([^"]|"")*"|[^",]*),("([^"]|"")*"|[^",]*)' AS is_good
FROM lines
WHERE line NOT SIMILAR TO '[ \t]*'
QUALIFY number > min(number) OVER (PARTITION BY file_id)
