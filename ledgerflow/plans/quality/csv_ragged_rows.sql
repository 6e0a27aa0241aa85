SELECT file_id, feed, r.record_no, len(r.fields)::INTEGER AS field_count, len(h.fields)::INTEGER AS header_fields,
       CASE WHEN field_count > header_fields THEN 'too_many' ELSE 'too_few' END AS problem
FROM csv_records r
JOIN (SELECT * FROM csv_records WHERE record_no = 1) h USING (file_id, feed)
WHERE field_count <> header_fields
