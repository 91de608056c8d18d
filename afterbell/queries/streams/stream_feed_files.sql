WITH records AS ${converted_records}
SELECT * FROM ${filed_bars}
