"""Build and search an inverted trigram index, and derive the trigrams a regex requires.

Only printable ASCII is indexed, in lowercase, so one index serves patterns in either case. See
Cox, "Regular expression matching with a trigram index" (2012).
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import text_or_empty

# Above these limits, enumerating the alternatives would cost more than it saves.
_MAX_CLASS_CHARACTERS = 8
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """An AND query that requires every part. With no parts, it matches any text."""

    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    """An OR query that requires at least one part."""

    parts: tuple[Query, ...]


type Query = str | AllOf | AnyOf

ANY_TEXT = AllOf(())


def trigram_query(pattern: str) -> Query:
    """Build a Boolean trigram query that is satisfied by every text the pattern matches.

    Returns ``ANY_TEXT`` for Java-only syntax and for patterns without required trigrams.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_summarize_sequence(regex_syntax.parse(pattern)))
    except (re.error, Warning):
        return ANY_TEXT


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def bitmap_block(doc_id: Column) -> Column:
    """Return the document's block of 64 ids that share a bitmap. A null id is treated as 0."""
    return F.shiftright(F.zeroifnull(doc_id).cast("long"), 6)


def bitmap_bit(doc_id: Column) -> Column:
    """Return the document's bit mask within the bitmaps of its block."""
    bit_index = F.zeroifnull(doc_id).cast("long").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings of ``trigram``, ``block`` and ``docs``, a bitmap of the block's matching ids.

    Store the index to reuse it for any later patterns. If left lazy, it is computed only for the
    queried trigrams, because Spark pushes that filter below the aggregation.
    """
    normalized = F.lower(F.regexp_replace(text_or_empty(), "[^ -~]+", "\n"))
    # Cast to binary for random access; string offsets require a scan from the start each time.
    bytes_df = docs.select("doc_id", normalized.cast("binary").alias("letters"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("letters") - 2, F.lit(1)))
    trigram = F.substring("letters", F.col("start"), 3).cast("string").alias("trigram")
    return (
        bytes_df.select("*", F.explode(starts).alias("start"))
        .select(trigram, "doc_id")
        .groupBy("trigram", bitmap_block(F.col("doc_id")).alias("block"))
        .agg(F.bit_or(bitmap_bit(F.col("doc_id"))).alias("docs"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a hit and its ``candidates``, one document bitmap per query."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings_df = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
                "postings"
            )
        )
    )
    bitmaps = {
        t: F.zeroifnull(F.try_element_at("postings", F.lit(t))) for t in query_trigrams
    }
    candidates = F.array(*(_evaluate_query(query, bitmaps) for query in queries)).alias(
        "candidates"
    )
    return postings_df.select("block", candidates).where(
        F.exists("candidates", lambda x: x != 0)
    )


def _evaluate_query(query: Query, postings: Mapping[str, Column]) -> Column:
    if isinstance(query, str):
        return postings[query]
    bitmaps = (_evaluate_query(part, postings) for part in query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda acc, x: acc.bitwiseAND(x), bitmaps)
    return reduce(lambda acc, x: acc.bitwiseOR(x), bitmaps)


# A subpattern is summarized as either the exact set of strings it matches or a trigram query.
type _Summary = frozenset[str] | Query

_EMPTY_MATCH = frozenset({""})


def _summarize_sequence(nodes: Iterable[tuple]) -> _Summary:
    required, exact_strings = [], _EMPTY_MATCH
    for part in (part for node in nodes for part in _summarize_node(*node)):
        if not isinstance(part, frozenset):
            required += [_as_query(exact_strings), part]
            exact_strings = _EMPTY_MATCH
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = frozenset(
                head + tail for head in exact_strings for tail in part
            )
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _summarize_node(opcode, argument) -> Iterator[_Summary]:
    match opcode.name:
        case "LITERAL":
            yield _summarize_character_class([(opcode, argument)])
        case "IN":
            yield _summarize_character_class(argument)
        case "SUBPATTERN":
            yield _summarize_sequence(argument[-1])
        case "BRANCH":
            yield _summarize_alternation(
                [_summarize_sequence(branch) for branch in argument[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                yield _summarize_alternation([_summarize_sequence(body), _EMPTY_MATCH])
            else:
                yield from [_summarize_sequence(body)] * min(min_repeats, 3)
                yield from [ANY_TEXT] * (max_repeats > min(min_repeats, 3))
        case "AT" | "ASSERT" | "ASSERT_NOT":
            yield _EMPTY_MATCH
        case _:
            yield ANY_TEXT


def _summarize_character_class(members: Iterable[tuple]) -> _Summary:
    code_points, is_enumerable = set(), True
    for opcode, argument in members:
        if opcode.name == "LITERAL" and chr(argument) == "[" and len(members) > 1:
            raise re.error("Java reads this as a nested class")
        if opcode.name == "LITERAL":
            code_points.add(argument)
        elif opcode.name == "RANGE":
            code_points.update(range(argument[0], argument[1] + 1))
        else:
            is_enumerable = False
    if not is_enumerable or not all(
        ord(" ") <= code <= ord("~") for code in code_points
    ):
        return ANY_TEXT
    lowercase_chars = frozenset(chr(code).lower() for code in code_points)
    return (
        lowercase_chars if len(lowercase_chars) <= _MAX_CLASS_CHARACTERS else ANY_TEXT
    )


def _summarize_alternation(branches: list[_Summary]) -> _Summary:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(summary: _Summary) -> Query:
    if not isinstance(summary, frozenset):
        return summary
    # Skip strings that contain another string in the set, since they add no new candidates.
    minimal = [
        text for text in sorted(summary) if not any(x in text for x in summary - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _all_of(parts: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(part for part in parts if part != ANY_TEXT))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)
