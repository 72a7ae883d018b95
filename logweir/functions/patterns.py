"""Wildcard search terms: ``%`` matches any text, ``_`` matches one character and everything else is literal.

Each function takes SQL expressions and returns a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence

GRAM_LENGTH = 3


def prepare_term_sql(term: str) -> str:
    """Compile a term into a struct of ``literal``, ``min_length`` and, if those checks are insufficient, ``regex``.

    The regex uses atomic groups to match each ``%``-delimited segment at its first occurrence. ``LIKE``
    would backtrack, so a term with many ``%`` wildcards could stall a task for hours.
    """
    literal = f"array_max(transform(split({term}, '[%_]'), run -> struct(length(run), run))).run"
    escaped = rf"regexp_replace({term}, r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    segments = f"replace(replace({escaped}, '_', '.'), '%', ')(?>.*?')"
    is_simple_term = rf"{term} RLIKE r'\A(%*[^%_]*%*|[%_]*)\z'"
    regex = rf"if({is_simple_term}, NULL, concat(r'(?s)\A(?>.*?', {segments}, ')'))"
    return f"struct({literal} AS literal, length(replace({term}, '%', '')) AS min_length, {regex} AS regex)"


def contains_term_sql(text: str, prepared_term: str) -> str:
    """Check whether the text contains a term compiled by :func:`prepare_term_sql`. Cheap predicates run first."""
    return (
        f"(contains({text}, {prepared_term}.literal) AND length({text}) >= {prepared_term}.min_length"
        f" AND ({prepared_term}.regex IS NULL OR {text} RLIKE {prepared_term}.regex))"
    )


def gram_size_sql(term: str) -> str:
    """Return the length of the term's longest literal substring, capped at three; 0 if it has only wildcards."""
    return f"least({GRAM_LENGTH}, array_max(transform(split({term}, '[%_]'), run -> length(run))))"


def term_grams_sql(term: str, size: str) -> str:
    """Return the n-grams that any matching text must contain. For size 0, use the minimum match length instead."""
    return f"if({size} = 0, array(string(length(replace({term}, '%', '')))), {_ngrams_sql(term, size)})"


def text_grams_sql(texts: Sequence[str], size: str) -> str:
    """Return the texts' distinct wildcard-free n-grams. For size 0, return all lengths from 0 to the longest text's."""
    max_length = f"greatest(NULL, {', '.join(f'length({text})' for text in texts)})"
    joined = f"concat_ws('%', {', '.join(texts)})"
    return f"if({size} = 0, cast(sequence(0, {max_length}) AS ARRAY<STRING>), {_ngrams_sql(joined, size)})"


def _ngrams_sql(text: str, size: str) -> str:
    when_clauses = " ".join(
        f"WHEN {length} THEN regexp_extract_all({text}, '(?s)(?=([^%_]{{{length}}})).', 1)"
        for length in range(1, GRAM_LENGTH + 1)
    )
    return f"array_distinct(CASE {size} {when_clauses} END)"
