SELECT step_number, action, copies IS NOT NULL AS table_exists,
       copies * (SELECT count(*) FROM stock_info) AS row_count,
       if(table_exists, 8, NULL) AS column_count
FROM (
    VALUES (1, 'ensure', 0), (2, 'append', 1), (3, 'ensure', 1), (4, 'append', 2), (5, 'clear', 0),
           (6, 'clear', 0), (7, 'append', 1), (8, 'recreate', 0), (9, 'drop', NULL),
           (10, 'drop', NULL)
) steps (step_number, action, copies)
