-- uses: numbered_good_lines
SELECT * EXCLUDE (line_no) FROM numbered_good_lines
