WITH docs AS {{document_words}},
starts AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
  SELECT doc_id, place, n, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
  FROM starts
),
repeated AS (FROM windows WHERE place + 19 <= n QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeated),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM starts ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
