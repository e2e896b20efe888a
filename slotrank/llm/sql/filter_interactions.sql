-- What the job filter_interactions returns, in plain DuckDB SQL that follows every document through every order.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic) AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
