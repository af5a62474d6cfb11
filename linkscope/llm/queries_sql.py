"""DuckDB reference implementations of the corpus queries, covering the parts expressible in SQL."""

_WORDS_CTE = r"""
    worded AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS lowered
        FROM documents)"""


def _shingle_groups_sql(shingle_size: int) -> str:
    return f"""
    WITH RECURSIVE {_WORDS_CTE},
    placed AS (SELECT doc_id, unnest(lowered) AS word, generate_subscripts(lowered, 1) AS place FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER run AS shingle FROM placed
        WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {shingle_size - 1} FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER run = {shingle_size}),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
    links AS (
        SELECT shared.doc_id, other
        FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member)
    SELECT doc_id, size AS n_shingles,
           (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
    FROM sizes"""


NEAR_DUPLICATE_GROUPS = _shingle_groups_sql(5)

MINHASH_CLASSES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_shingle_groups_sql(2)})"
)

UNIGRAM_SCORES = f"""
    WITH {_WORDS_CTE},
    tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append(lowered, ' ')) AS token
        FROM worded),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

TEXTS_WITHOUT_BOILERPLATE = r"""
    WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    placed AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
    trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM placed),
    judged AS (
        SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id"""

TEXT_MEASURES = rf"""
    WITH {_WORDS_CTE},
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER eight AS content FROM placed
        WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY count(*) OVER eight = 8),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS words
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM worded)
    SELECT doc_id, len(lined.words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.words, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)"""
