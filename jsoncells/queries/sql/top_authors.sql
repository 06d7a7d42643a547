SELECT row_number() OVER ranking::INTEGER AS position, author, n,
       n / sum(n) OVER () AS share, sum(n) OVER ranking / sum(n) OVER () AS cumulative_share
FROM author_counts
WINDOW ranking AS (ORDER BY n DESC, author)
QUALIFY position <= 100
