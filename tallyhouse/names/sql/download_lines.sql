WITH split AS (
    SELECT file_id,
           string_split(
               regexp_replace(body, '\A[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g'), chr(10)
           )[2:] AS lines
    FROM name_gender_files
)
SELECT file_id, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line FROM split
