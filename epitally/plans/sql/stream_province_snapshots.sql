-- uses: province_snapshot
SELECT * FROM province_snapshot
