WITH tidy AS (
    SELECT translate(
        regexp_replace(COLUMNS(*), '\A[ \t\r"]+|[ \t\r"]+\z', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
    FROM ${name_gender_full_refresh}
)
SELECT name, count(*) AS records,
       count(*) FILTER (gender = 'f') AS female_records,
       count(*) FILTER (gender = 'm') AS male_records,
       female_records / nullif(female_records + male_records, 0) AS female_share
FROM tidy
WHERE name <> ''
GROUP BY name
