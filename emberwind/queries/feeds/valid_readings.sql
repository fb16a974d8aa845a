SELECT * EXCLUDE (file_path, line, outcome) FROM ${judged_lines} WHERE outcome = 'accepted'
