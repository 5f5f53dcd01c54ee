"""Reference SQL (DuckDB dialect) for the document and vector jobs."""

ASSEMBLE_PAGES = """
SELECT file_path, max(modified_at) AS modified_at, max(size_bytes) AS size_bytes,
       coalesce(string_agg('\n--- Page ' || page_no::VARCHAR || ' ---\n' || page_text || '\n', '' ORDER BY page_no)
                FILTER (WHERE page_text IS NOT NULL AND page_text <> ''), '') AS text,
       count(*) FILTER (WHERE page_text IS NOT NULL AND page_text <> '')::INTEGER AS page_count
FROM pdf_pages GROUP BY file_path
"""

DOCUMENT_IDS = """
SELECT DISTINCT file_path,
       md5(file_path || '_' || strftime(modified_at, '%Y-%m-%d %H:%M:%S.%f') || '_' || size_bytes::VARCHAR) AS doc_id,
       string_split(file_path, '/')[-1] AS source
FROM pdf_pages
"""

_SCORED = """
WITH v AS (SELECT vec_id, label, embedding::DOUBLE[] AS e, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS n
           FROM embeddings),
p AS (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.e, c.e) / (q.n * c.n) AS score
      FROM v q JOIN v c ON q.label = c.label AND q.vec_id <> c.vec_id WHERE q.n > 0 AND c.n > 0),
r AS (SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) - 1)::INTEGER AS rank FROM p)
"""

SIMILARITY_SEARCH = _SCORED + "SELECT query_id, rank, vec_id, score FROM r WHERE rank < 4"

THRESHOLD_SEARCH = _SCORED + "SELECT query_id, rank, vec_id, score FROM r WHERE rank < 5 AND score >= 0.7"

INDEX_STATS = """
SELECT label::VARCHAR AS namespace, count(*) AS vector_count, max(len(embedding))::INTEGER AS dimension
FROM embeddings GROUP BY ROLLUP (label::VARCHAR)
"""

DELETE_VECTORS = "SELECT vec_id, label FROM embeddings WHERE NOT coalesce(label = 3 AND vec_id % 10 = 0, false)"

CLEAR_NAMESPACE = "SELECT vec_id, label FROM embeddings WHERE label IS DISTINCT FROM 0"
