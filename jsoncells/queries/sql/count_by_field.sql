SELECT author, n FROM author_counts
