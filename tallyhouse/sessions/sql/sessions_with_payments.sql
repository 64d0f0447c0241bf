SELECT * EXCLUDE (year_month) FROM ${joined_rows}
