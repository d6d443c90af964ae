-- uses: imported_totals
SELECT row_number() OVER (
    ORDER BY confirmedCount DESC, datetime NULLS FIRST, provinceShortName NULLS FIRST, pid
) AS rank_no, *
FROM imported_totals
