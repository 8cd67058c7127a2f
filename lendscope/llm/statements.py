"""Reference DuckDB SQL used to validate the results of selected ``queries``."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', largest_id, NULL) AS refers_to
FROM payloads
"""

# Each turn adds 24 characters of markers and newlines; escaping a special token adds one backslash.
CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)
            AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, role, text)
            AS learned,
        sum(length(role) + length(text) + 24
            + len(regexp_extract_all(text, '<\\*\|(im_start|im_end|endoftext)\|>'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(learned) AS loss_chars,
    sha256(learned) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) AS query
    JOIN vectors AS other ON other.vec_id <> query.vec_id AND len(other.vector) = len(query.vector)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

# Hex-encode the text (two digits per byte) because DuckDB slices strings by character.
REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, hex(coalesce(text, '')) AS digits FROM documents
), bytes AS (
    SELECT row_no, unnest([
        {start: i, byte: digits[2 * i + 1:2 * i + 2], passage: digits[2 * i + 1:2 * i + 400]}
        FOR i IN range(strlen(digits) // 2)], recursive := true)
    FROM texts
), judged AS (
    SELECT row_no, start, byte,
        strlen(passage) = 400 AND count(*) OVER (PARTITION BY md5_number(passage)) > 1 AS repeats
    FROM bytes
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY start ROWS 199 PRECEDING) AS gone,
        repeats AND count_if(repeats) OVER (
            PARTITION BY row_no ORDER BY start ROWS 200 PRECEDING) = 1 AS opens
    FROM judged
)
SELECT doc_id, count(start) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS gram
          FROM pieces, range(1, 6) AS sizes(k))
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT whole.lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l,
        tail.f AS r, n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.gram = whole.gram[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.gram = whole.gram[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) AS sizes
        ON sizes.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    * EXCLUDE (lang)
FROM cuts
WHERE NOT EXISTS (
    FROM cuts AS longer
    WHERE longer.lang = cuts.lang AND longer.phrase <> cuts.phrase AND longer.a >= cuts.a
        AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' '))
QUALIFY rank <= 2000
"""

# Recursive step: advance each document from its current Merkle tree node to the parent node.
_MERKLE_STEP_SQL = """
    SELECT doc_id, leaf, tree, sha256(lefts || node || rights), sha256(lefts || folded || rights),
        siblings || lefts || rights, (width + 2) // 3, place // 3, subroot
    FROM (
        SELECT *, [coalesce(any_value(node) FILTER (place % 3 = 0) OVER run, ''),
                   coalesce(any_value(node) FILTER (place % 3 = 1) OVER run, ''),
                   coalesce(any_value(node) FILTER (place % 3 = 2) OVER run, '')] AS nodes,
            coalesce(array_to_string(nodes[1:place % 3], ''), '') AS lefts,
            coalesce(array_to_string(nodes[place % 3 + 2:], ''), '') AS rights
        FROM {} WHERE width > 1 WINDOW run AS (PARTITION BY tree, place // 3))
"""

# Expects a `received` table of documents with an additional `received_text` column.
RECEIVED_TEXTS_AUDIT_SQL = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, coalesce('+' || source, '') AS source_tree,
        [sha256(array_to_string([coalesce(strlen(x) || ':' || x, '-')
            FOR x IN [doc_id::VARCHAR, source, lang, n_chars::VARCHAR, body]], ''))
         FOR body IN [text, received_text]] AS digests
    FROM received
), in_source AS (
    SELECT doc_id, digests[1] AS leaf, source_tree AS tree, leaf AS node, digests[2] AS folded,
        '' AS siblings, count(*) OVER (PARTITION BY source_tree) AS width,
        row_number() OVER (PARTITION BY source_tree ORDER BY doc_id NULLS FIRST, leaf) - 1 AS place,
        '' AS subroot
    FROM leaves
    UNION ALL {_MERKLE_STEP_SQL.format("in_source")}
), in_top AS (
    SELECT doc_id, leaf, '' AS tree, node, folded, siblings,
        count(DISTINCT below.tree) OVER () AS width,
        dense_rank() OVER (ORDER BY below.tree) - 1 AS place, node AS subroot
    FROM in_source AS below WHERE below.width = 1
    UNION ALL {_MERKLE_STEP_SQL.format("in_top")}
)
SELECT doc_id, leaf, subroot, node AS root, sha256(siblings) AS proof_sha256,
    folded AS folded_root, folded = node AS verified
FROM in_top WHERE width = 1
"""
