-- Every document's importance weight toward the benchmark, and its rank if among the 5% drawn.
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
), worded AS (
    SELECT doc_id, is_target,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT doc_id, is_target,
        unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM worded
), features AS (
    SELECT doc_id, is_target, crc32(feature) % 10000 AS bucket
    FROM (
        SELECT doc_id, is_target,
            unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS feature
        FROM runs)
    WHERE feature IS NOT NULL
), counts AS (
    SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)
    ))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_features, sum(gain)::BIGINT AS weight
    FROM features JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
        coalesce(weight, 0) + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('42:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score,
        len(words) AS n_words
    FROM worded LEFT JOIN weights USING (doc_id) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY n_words >= 20 ORDER BY score DESC, doc_id) AS place,
        count(*) OVER (PARTITION BY n_words >= 20) * 5 // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN n_words >= 20 AND place <= drawn THEN place END AS rank, n_words
FROM placed
