-- The last 100,000 lines of the post dump.
SELECT line_no, row_number() OVER (ORDER BY line_no DESC) AS from_end, line
FROM post_lines QUALIFY from_end <= 100000
