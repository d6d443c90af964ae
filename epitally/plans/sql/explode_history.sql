-- uses: history_rows
SELECT * EXCLUDE (row_id, sent, "timestamp") FROM history_rows
