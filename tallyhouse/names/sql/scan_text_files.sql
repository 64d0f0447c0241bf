SELECT file_id, source_path, strlen(body) AS byte_count, length(body) AS char_count,
       len(lines) - (lines[-1] = '')::BIGINT AS line_count, lines[1] AS first_line,
       if(body IS NULL, NULL, min(file_id) OVER (PARTITION BY body)) AS first_copy_id
FROM (SELECT *, string_split(body, chr(10)) AS lines FROM name_gender_files)
