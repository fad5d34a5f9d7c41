-- uses: headers_in_phases
SELECT DISTINCT * FROM headers_in_phases
