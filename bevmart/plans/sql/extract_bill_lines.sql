SELECT * FROM bill_lines
