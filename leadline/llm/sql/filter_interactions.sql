-- Per source, what each of five filters removes at each step of each of their orders.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_filter([
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS sequence,
        unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, list_contains(failed, sequence[step]) AS fails,
        list_has_any(failed, sequence[:step - 1]) AS gone
    FROM judged, steps
), counted AS (
    SELECT part, array_to_string(sequence, '') AS filter_order, step,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
    filter_order[step] AS "filter"
FROM counted
