SELECT route, row_key, family, qualifier, value FROM incoming_lines JOIN line_cells USING (line)
