WITH runs AS (
    SELECT id,
        regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}_]+|[^\p{L}\p{M}\p{Nd}_]+') AS runs
    FROM (SELECT doc_id AS id, text FROM documents)
), compared AS (
    -- Words and the gaps between them alternate. A copy goes, and so does the gap before it.
    SELECT *, coalesce(
        regexp_full_match(run, '\p{L}+') AND lower(run) = lower(lag(run, 2) OVER in_text)
            AND regexp_full_match(lag(run) OVER in_text, '[\s\v\x{85}\p{Z}]+'), false) AS is_copy
    FROM (SELECT id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM runs)
    WINDOW in_text AS (PARTITION BY id ORDER BY place)
), kept AS (
    SELECT * FROM compared
    QUALIFY NOT is_copy AND NOT lead(is_copy, 1, false) OVER (PARTITION BY id ORDER BY place)
), rejoined AS (
    SELECT id, string_agg(run, '' ORDER BY place) AS text FROM kept GROUP BY id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INTEGER AS place,
    token, count(*) AS token_count
FROM (SELECT unnest(string_split(text, ' ')) AS token FROM rejoined)
WHERE token <> ''
GROUP BY token
QUALIFY place <= 100
