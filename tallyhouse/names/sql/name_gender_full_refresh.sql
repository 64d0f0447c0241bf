WITH split AS (
    SELECT *, string_split(
        regexp_replace(body, '\A[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+\z', '', 'g'),
        chr(10)
    )[2:] AS lines
    FROM name_gender_files
    WHERE body IS NOT NULL
),
records AS (
    SELECT file_id, string_split(line, ',') AS fields
    FROM (SELECT file_id, unnest(lines) AS line FROM split)
),
newest AS (
    SELECT file_id
    FROM split
    WHERE file_id NOT IN (SELECT file_id FROM records WHERE len(fields) <> 2)
    QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT fields[1] AS name, fields[2] AS gender FROM records JOIN newest USING (file_id)
