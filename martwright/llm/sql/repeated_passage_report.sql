WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts),
repeated AS (
    SELECT doc_id, place FROM places WHERE place + 34 <= len(words)
    QUALIFY count(*) OVER (PARTITION BY array_to_string(words[place:place + 34], ' ')) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS is_removed FROM repeated)
SELECT doc_id, count(place) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents
LEFT JOIN (SELECT doc_id, place, words[place] AS word FROM places) USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
