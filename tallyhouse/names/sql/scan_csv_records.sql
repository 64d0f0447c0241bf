WITH fields AS (
    SELECT file_id, regexp_extract(line, '\A("([^"]|"")*"|[^",]*),', 1) AS one,
           line[length(one) + 2:] AS two
    FROM ${csv_lines}
    WHERE is_good
)
SELECT file_id,
       nullif(if(one LIKE '"%', replace(one[2:-2], '""', '"'), one), '') AS name,
       nullif(if(two LIKE '"%', replace(two[2:-2], '""', '"'), two), '') AS gender
FROM fields
