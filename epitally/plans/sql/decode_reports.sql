-- uses: valid_reports
SELECT * EXCLUDE (row_id, value, sent, report_date) FROM valid_reports
