WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df, sum(count(*)) OVER () AS words,
           (SELECT count(*) FROM documents) AS n
    FROM words GROUP BY doc_id, term
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           sum(round(ln(1 + (d.n - d.df + 0.5) / (d.df + 0.5)) * d.tf * 2.2
               / (d.tf + 1.2 * (0.25 + 0.75 * d.length * d.n / d.words)) * 2 ^ 30)) / 2 ^ 30 AS score
    FROM postings q JOIN postings d USING (term) WHERE q.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
