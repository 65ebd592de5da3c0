WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset, sum(size) OVER () AS total FROM sized),
cut AS (SELECT *, ((2 * byte_offset + size) * 16 // (2 * total))::INT AS shard FROM placed)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, byte_offset FROM cut
