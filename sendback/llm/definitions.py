"""Reference DuckDB queries for the results that plain SQL can express. Not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

from sendback.llm.lexical_search import TERM_PATTERN
from sendback.llm.license_templates import LICENSE_TEMPLATES

_LOWER_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS = f"regexp_extract_all({_LOWER_TEXT}, '{TERM_PATTERN}')"

_TEMPLATE_ROWS = ", ".join(
    "($${}$$, $${}$$, $${}$$)".format(*row) for row in LICENSE_TEMPLATES
)

# Brute force: score every passage that starts with a template shingle, then compare matches pairwise.
LICENSE_SCAN_SQL = rf"""
WITH templates AS (
    SELECT *, regexp_extract_all(lower(passage), '[\p{{L}}\p{{N}}]+') AS words
    FROM (VALUES {_TEMPLATE_ROWS}) AS listed(license, passage, kind)
), template_shingles AS (
    SELECT license, passage, kind, 5 * len(words) // 4 AS span,
        list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)])
            AS shingles
    FROM templates
), document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT DISTINCT doc_id, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+') AS words
        FROM documents
    )
), document_shingles AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS shingle
    FROM document_words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), passages AS (
    SELECT doc_id, license, kind, list(place ORDER BY place) OVER onward AS places,
        count(DISTINCT shingle) OVER onward / len(shingles) AS containment,
        2 * count(DISTINCT shingle) OVER onward - len(shingles) AS evidence
    FROM document_shingles JOIN (SELECT *, unnest(shingles) AS shingle FROM template_shingles)
        USING (shingle)
    WINDOW onward AS (
        PARTITION BY doc_id, passage ORDER BY place RANGE BETWEEN CURRENT ROW AND span FOLLOWING
    )
), matches AS (
    SELECT *, places[len(places) // 2 + 1] AS middle
    FROM passages WHERE containment >= if(kind = 'notice', 0.8, 1)
), winners AS (
    SELECT doc_id, license, max({{'e': evidence, 'c': containment, 'k': kind}}) AS best
    FROM matches own WHERE NOT EXISTS (
        FROM (SELECT doc_id, evidence, unnest(places) AS place FROM matches) rival
        WHERE rival.doc_id = own.doc_id AND rival.evidence > own.evidence
            AND abs(rival.place - own.middle) <= if(own.kind = 'reservation', 25, 0)
    )
    GROUP BY doc_id, license
), listed AS (
    SELECT doc_id, list(license ORDER BY license) AS licenses,
        list(best.c ORDER BY license) AS containments, list(best.k ORDER BY license) AS kinds
    FROM winners GROUP BY doc_id
)
SELECT doc_id, coalesce(licenses, []) AS licenses, coalesce(containments, []) AS containments,
    coalesce(kinds, []) AS kinds
FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN listed USING (doc_id)
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT DISTINCT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM vectors
    UNION SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reachable r GROUP BY vec_id
"""

BENCHMARK_MATCHES_SQL = rf"""
WITH occurrences AS (
    SELECT doc_id, unnest({_TERMS}) AS term FROM documents
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM occurrences GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM occurrences
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM (SELECT DISTINCT * FROM benchmark))
        JOIN frequencies USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

CHAT_AUDIT_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)
            AS all_turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, role, text)
            AS under_loss,
        sum(length('### ' || role || ': ' || text || '</turn>') + 1
            + len(regexp_extract_all(text, '\\|### |</turn>'))) AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256, length(under_loss) AS loss_chars,
    sha256(under_loss) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars
FROM joined
"""
