SELECT line_id, file_name, line_text, verdict AS reason FROM judged_lines WHERE verdict NOT IN ('good', 'header')
