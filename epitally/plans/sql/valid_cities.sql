-- uses: valid_reports
SELECT * FROM valid_reports WHERE statisticsData IS NULL
