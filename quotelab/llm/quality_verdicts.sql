WITH docs AS (
  SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM {{document_words}}
),
starts AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
  SELECT doc_id, place, n, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
  FROM starts
),
repeated AS (FROM windows WHERE place + 7 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
),
measured AS (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
    length(regexp_replace(text, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
    len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
    len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_stutters
  FROM docs LEFT JOIN covered USING (doc_id)
),
ledger AS (
  SELECT *, (n_words < 20)::BIGINT + 2 * (100 * n_repeat_words > 30 * n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
    + 8 * (5 * n_capitals > 2 * n_letters)::INT + 16 * (2 * n_letters < word_chars)::INT
    + 32 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT + 64 * (10 * n_stutters > 3 * n_words)::INT
    + 128 * (10 * n_dup_lines > 3 * n_lines)::INT + 256 * (n_words > 100000)::INT AS failure_bits
  FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  failure_bits % 4 > 0 AS base_failed, failure_bits % 128 = 0 AS kept,
  n_lines, n_letters, n_capitals, n_stutters, failure_bits, 'v2' AS policy
FROM ledger
