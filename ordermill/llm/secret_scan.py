"""Finding and masking credentials in texts, with built-in functions only.

The trigram index names the documents in which each rule can match, and only those are searched
with it. A rule without mandatory trigrams is run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import trigrams
from ordermill.llm.columns import as_row_struct, let, prefix_sums, text_or_empty
from ordermill.sources.workspace import materialize

MASK = "[SECRET]"

_SPANS_TYPE = (
    "array<struct<start: long, rule: int, end: long, kind: string, secret_start: long>>"
)
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern that never matches the empty text.

    Its leftmost non-overlapping matches are found first. The secret in each is its ``group``, which
    must end where the match does. Secrets shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in standard envelopes: PEM, JSON web tokens, HTTP bearer tokens and URL passwords.
ENVELOPE_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

STANDARD_RULES = (*BASE_RULES, *ENVELOPE_RULES)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """For each input ``row``, the ``spans`` of all secrets in its whole ``text``.

    A span is a whole match. It has ``start`` and exclusive ``end`` in code points, the position and
    ``kind`` of its ``rule``, and ``secret_start``, where the rule's group begins. Spans are ordered
    by start, ties by rule; those of different rules may overlap.
    ``index`` is a stored ``trigram_index`` of the same documents, if there is one.

    A null or empty text has no spans. Rows with a null or repeated ``doc_id`` share postings, which
    only adds candidates, so each gets its own spans. Other columns only travel in ``row``. An empty
    table gives an empty result.
    """
    queries = [trigrams.trigram_query(rule.pattern) for rule in rules]
    selective = [
        query for query in dict.fromkeys(queries) if query != trigrams.ANY_TEXT
    ]
    rows = docs.select(
        as_row_struct(docs.columns),
        trigrams.bitmap_block(F.col("doc_id")).alias("block"),
    )
    if selective:
        index = trigrams.build_trigram_index(docs) if index is None else index
        # Once stored, the hits have a known size; while it is small, no text is shuffled.
        hits = materialize(trigrams.search_index(index, selective), "candidates")
        rows = rows.join(hits, "block", "left")

    def is_candidate(query: trigrams.Query) -> Column:
        if query not in selective:
            return F.lit(True)
        bitmap = F.col("candidates")[selective.index(query)]
        return bitmap.bitwiseAND(trigrams.bitmap_bit(F.col("row.doc_id"))) != 0

    text = F.col("row.text")
    none = F.array().cast(_SPANS_TYPE)
    found = [
        F.when(
            is_candidate(query) & text.rlike(rule.pattern),
            _find_spans(text, rule, number),
        )
        for number, (rule, query) in enumerate(zip(rules, queries))
    ]
    spans = F.concat(none, *(F.coalesce(each, none) for each in found))
    return rows.select("row", F.sort_array(spans).alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES, mask: str = MASK
) -> DataFrame:
    """The input rows, with ``mask`` in ``text`` for each run of overlapping secrets.

    What a match holds before its secret, such as the name of an assigned value, stays.
    ``n_chars``, if there is such a column, follows the new text. Rows without a secret, those
    with a null text among them, stay exactly as they are.
    """
    masked = _mask_spans(text_or_empty("row.text"), F.col("spans"), mask)

    def with_text(text: Column) -> Column:
        changed = F.col("row").withField("text", text)
        if "n_chars" not in docs.columns:
            return changed
        return changed.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )

    row = F.when(F.size("spans") > 0, let(masked, with_text)).otherwise(F.col("row"))
    return scan_secrets(docs, rules).select(F.inline(F.array(row)))


def _find_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """The spans of a rule that matches. Each ends where the gaps and matches so far add up to."""
    pattern = F.lit(rule.pattern)

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda each: F.length(each).cast("long"))

    def group_lengths(group: int) -> Column:
        return lengths(F.regexp_extract_all(text, pattern, group))

    def span(end: Column, length: Column) -> Column:
        start = end - length["match"]
        secret_start = end - length["secret"]
        found = F.struct(start, F.lit(number), end, F.lit(rule.kind), secret_start)
        return F.when(length["secret"] >= rule.min_length, found)

    def locate(matches: Column) -> Column:
        gaps = F.slice(lengths(F.split(text, pattern)), 1, F.size(matches))
        ends = prefix_sums(F.zip_with(gaps, matches, lambda gap, match: gap + match))
        secrets = group_lengths(rule.group) if rule.group else matches
        both = F.arrays_zip(matches.alias("match"), secrets.alias("secret"))
        return F.array_compact(F.zip_with(ends, both, span).cast(_SPANS_TYPE))

    return let(group_lengths(0), locate)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # With starts and ends each sorted, text is uncovered from an end to the next start, if later.
    froms = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    tos = F.array_append(
        F.sort_array(spans["secret_start"]), F.length(text).cast("long")
    )

    def uncovered(code_points: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = (4 * start + 1).cast("int")
            size = (4 * (end - start)).cast("int")
            part = F.substring(code_points, first, size)
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32"),
            )

        return F.zip_with(froms, tos, between)

    # In a fixed-width encoding, cutting out a part does not have to count from the text's start.
    return F.array_join(let(F.encode(text, "UTF-32"), uncovered), mask)
