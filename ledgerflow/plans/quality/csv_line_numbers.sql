SELECT file_id, feed, record_no, first_line_no, last_line_no FROM csv_records WHERE record_no > 1
