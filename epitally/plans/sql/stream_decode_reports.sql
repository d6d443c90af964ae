-- uses: decode_reports
SELECT * FROM decode_reports
