SELECT unnest(string_split(author || chr(9) || n, chr(10))) AS line FROM author_counts
