"""DuckDB SQL reference queries for the parts of the corpus reports that have exactly specified results."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM tokens QUALIFY len(five) = 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM tokens QUALIFY len(five) = 5 OR place = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(five) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b USING (five) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT dst, root FROM reached JOIN links ON src = doc_id
)
SELECT doc_id, n_shingles, min(root) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), windows AS (
    SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 3])) AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words[:span] AS words, count(*) AS f FROM windows JOIN range(5) AS spans(span) ON span <= len(words)
    GROUP BY ALL HAVING f >= 30
), scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r, 2000000 * a::HUGEINT // (l + r) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), around AS (
    SELECT lang, words[head:tail] AS words, max(f) AS most
    FROM counts, range(1, 4) AS heads(head), range(2, 5) AS tails(tail)
    WHERE head < tail AND tail <= len(counts.words) AND tail - head + 1 < len(counts.words) GROUP BY ALL
), free AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
    FROM scored LEFT JOIN around USING (lang, words)
    JOIN (SELECT lang, f AS n FROM counts WHERE words = []) USING (lang)
    WHERE 100 * coalesce(most, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM free QUALIFY rank <= 2000
"""
