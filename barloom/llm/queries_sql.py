"""Brute-force DuckDB SQL reference implementations of some of the predefined queries."""

from barloom.llm.documents import WORD
from barloom.llm.quality import BASE_POLICY, CURRENT_POLICY, POLICIES, RULES, rule_mask

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '{WORD}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(2, len(words) - 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized AS x JOIN sized AS y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::TEXT AS item_id, {_PLAIN_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(2, len(words) - 8))]) AS phrase
    FROM items WHERE len(words) > 0
), texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), places AS (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), phrases AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS position
    FROM phrases JOIN windows ON word = phrase[1] AND ahead[:len(phrase)] = phrase
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

_FAILURES = " + ".join(
    f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(RULES.values())
)

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD}') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents
), places AS (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), phrases AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY start)
), repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS position
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT position) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words,
        len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words
    FROM texts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failures & {rule_mask(BASE_POLICY)}) <> 0 AS base_failed, (failures & {rule_mask(CURRENT_POLICY)}) = 0 AS kept,
    failures
FROM (SELECT *, ({_FAILURES})::BIGINT AS failures FROM measured)"""

_POLICY_RULES = ", ".join(
    f"({version}, '{rule}', {rule_mask([rule])}, {rule_mask(policy)})"
    for version, policy in POLICIES.items()
    for rule in policy
)

QUALITY_POLICY_REPORT = f"""
SELECT version, rule, count(*) FILTER (failed & own <> 0) AS failed_docs,
    count(*) FILTER (failed = own) AS regained_docs, sum(if(failed = own, n_words, 0))::BIGINT AS regained_words,
    count(*) FILTER (failed = 0) AS kept_docs, sum(if(failed = 0, n_words, 0))::BIGINT AS kept_words,
    bit_or(failed) AS active_rules
FROM (
    SELECT *, failures & enforced AS failed
    FROM ({QUALITY_VERDICTS}), (VALUES {_POLICY_RULES}) AS rules(version, rule, own, enforced)
) GROUP BY ALL"""

INFILLED_DOCUMENTS = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || sha256(concat('1:', doc_id))[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        concat(array_to_string(units[1:a], '')) AS prefix, concat(array_to_string(units[a + 1:b], '')) AS middle,
        concat(array_to_string(units[b + 1:], '')) AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle) ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""

# Bitwise CRC-32 of the id's decimal string. 3988292384 is the reflected CRC-32 polynomial.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(digit) >> i & 1 FOR i IN range(8)] FOR digit IN string_split(conv_id::TEXT, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)))"""

CONVERSATION_PREFIXES = f"""
WITH originals AS (
    SELECT conv_id, list({{role: role, text: text}} ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WHERE conv_id IS NOT NULL GROUP BY conv_id
), rebuilt AS (
    SELECT own.conv_id, list_concat(base.turns[1:head], own.turns[head + 1:]) AS turns
    FROM (SELECT *, {_CRC32_OF_ID} % 9 AS head FROM originals) AS own
    LEFT JOIN originals AS base ON base.conv_id = own.conv_id - own.conv_id % 5
), nodes AS (
    SELECT turns[1:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(concat(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)))) AS ends_sha256
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM rebuilt) GROUP BY ALL
), children AS (SELECT path[1:depth - 1] AS path, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY ALL
), subtrees AS (
    SELECT path[1:top] AS path, count(*) FILTER (n_children IS NULL) AS n_leaves,
        coalesce(sum((n_convs - 1) * strlen(path[depth].text)), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN children USING (path)) GROUP BY ALL
)
SELECT nodes.conv_id, nodes.depth, parents.conv_id AS parent_conv_id, nodes.n_convs,
    coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, nodes.ends_sha256
FROM nodes JOIN subtrees USING (path) LEFT JOIN children USING (path)
LEFT JOIN nodes AS parents ON parents.depth = nodes.depth - 1 AND parents.path = nodes.path[1:nodes.depth - 1]"""
