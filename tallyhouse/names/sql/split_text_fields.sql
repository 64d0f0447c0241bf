SELECT file_id, line_number::INT AS line_number, len(fields)::INT AS field_count,
       fields[1] AS name, fields[2] AS gender
FROM (SELECT *, string_split(line, ',') AS fields FROM ${download_lines})
