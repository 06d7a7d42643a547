SELECT author AS key, n FROM author_counts
