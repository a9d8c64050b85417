SELECT file_name, line_no, line FROM feed_lines WHERE length(line) > 0
