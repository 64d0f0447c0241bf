SELECT * FROM ${timed_rows}
