"""Batch contact search with pagination.

Joining searches to contacts on user alone would produce the Cartesian product of a hot user's searches
and contacts in a single task. This module avoids that skew as follows:

* Contacts are grouped into *chunks*, numbered by the ``shelf`` column: rows holding a bounded number of
  one user's contacts in id order. A search first counts its matches per chunk, then reads its page from
  only the chunks that overlap it.
* A user is *hot* (the ``busy`` column) if their contact or call count exceeds the chunk size. Any other
  user's contacts fit in a single chunk, and their calls are answered in the task that builds it.
* A hot user's identical searches are deduplicated before counting, regardless of the pages requested.
* A hot user's contacts also get a chunked inverted index of *grams*: a field's n-grams of one to three characters,
  or the minimum lengths it satisfies. A search scans only the chunks of its most selective gram, so it checks only
  contacts containing some of its literal text. Index chunks copy contacts, so they are built only for grams whose
  savings justify the cost. Other searches, including those without terms, use the gram '' to scan the full book.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from logweir.functions import patterns
from logweir.functions.query_strings import DEFAULT_PAGE, DEFAULT_PAGE_SIZE
from logweir.operators.bloom import bloom_semi_join
from logweir.operators.contacts.lifetimes import MAX_POSITION
from logweir.operators.contacts.validation import MAX_PAGE_SIZE, is_valid
from logweir.operators.joins import hint_shuffle_join, skew_join
from logweir.operators.ordered import (
    Bucketing,
    build_range_bucketer,
    with_running_total,
)
from logweir.operators.projection import union_by_name, with_column_evaluated_once
from logweir.workspace import checkpoint

# The contact fields searched for each term; at least one of them must contain it.
TERM_FIELDS = {
    "name_term": ("first_name", "last_name"),
    "email_term": ("email",),
    "phone_term": ("phone",),
}
SEARCH_KEY = ("user_id", *TERM_FIELDS)

_SEARCHED_FIELDS = [field for fields in TERM_FIELDS.values() for field in fields]
_GRAM_KEY = ("user_id", "gram")
_CHUNK_KEY = (*_GRAM_KEY, "shelf")
_PAGE_OFFSET_SQL = "((page - 1L) * size)"
_SEGMENT_SIZE = 256
_BITS_PER_LEVEL = 4
# Approximate cost, in comparisons, of shuffling, sorting and storing a copy of a contact. Does not affect results.
_COPY_COST = 32

# Maximum number of contacts per chunk.
CHUNK_SIZE = 500


def valid_searches(calls: DataFrame) -> DataFrame:
    """Return the terms, ``page`` and ``size`` of authenticated search calls that pass validation."""
    return calls.filter(isnotnull("user_id") & is_valid("search_contacts")).selectExpr(
        "call_id",
        "user_id",
        *[
            f"coalesce(filters.{term.removesuffix('_term')}, '') AS {term}"
            for term in TERM_FIELDS
        ],
        f"coalesce(nullif(filters.page, 0), {DEFAULT_PAGE}) AS page",
        f"coalesce(nullif(filters.size, 0), {DEFAULT_PAGE_SIZE}) AS size",
    )


class ContactSearch:
    """Run a batch of :func:`valid_searches` against a contact table.

    A contact matches if it contains every non-empty term. Matching is case-sensitive; ``%`` matches any text and
    ``_`` matches one character. Only the searched fields and the ``shown`` columns (all by default) are shuffled.
    :meth:`totals` needs no ``shown`` columns, while :meth:`pages` requires at least ``id``.
    """

    # The key columns that identify a result set, and the SQL predicate for which contacts ``c`` are visible to it.
    _listing: Sequence[str] = SEARCH_KEY
    _visible = "true"

    def __init__(
        self,
        searches: DataFrame,
        contacts: DataFrame,
        shelf_size: int = CHUNK_SIZE,
        shown: Sequence[str] | None = None,
    ):
        columns = ("id", *contacts.drop("id", "user_id").columns)
        projected_columns = [
            name
            for name in columns
            if shown is None or name in (*shown, *_SEARCHED_FIELDS)
        ]
        self._in_id_order = "id" in projected_columns
        searches = checkpoint(searches)
        user_stats = checkpoint(_compute_user_stats(searches, contacts, shelf_size))
        bucketed_contacts = _assign_id_ranges(contacts, user_stats, projected_columns)
        calls = checkpoint(
            skew_join(
                searches,
                hint_shuffle_join(user_stats.filter("calls > 0").drop("calls")),
                "user_id",
                "left",
            )
        )
        self._quiet_calls = _with_prepared_terms(
            _join_book_chunks(
                calls.filter("busy IS NOT TRUE"), bucketed_contacts, shelf_size
            )
        )

        # The remaining steps apply only to hot users.
        self._searches = calls.filter("busy").select(*searches.columns)
        candidates = checkpoint(_candidate_grams(calls.filter("busy")))
        gram_kinds_by_user = candidates.groupBy("user_id", "ranges").agg(
            collect_set("kind").alias("kinds")
        )
        book_chunks = checkpoint(
            _join_book_chunks(gram_kinds_by_user, bucketed_contacts, shelf_size).filter(
                "contacts IS NOT NULL"
            )
        )
        self._lookups = checkpoint(_choose_grams(candidates, book_chunks))
        self._shelves = union_by_name(
            [
                book_chunks,
                checkpoint(_build_gram_chunks(book_chunks, self._lookups, shelf_size)),
            ]
        )

    def totals(self) -> DataFrame:
        """Return the total match count and page count for each call."""
        totals = self._counts.groupBy(*self._listing).agg(
            F.sum("matches").alias("matches")
        )
        hot_user_counts = skew_join(
            self._searches, hint_shuffle_join(totals), self._listing, "left"
        )
        regular_user_counts = self._quiet_calls.withColumn(
            "matches", array_size(expr(_matching_sql(self._visible)))
        )
        return (
            union_by_name([hot_user_counts, regular_user_counts])
            .selectExpr("call_id", "page", "size", "coalesce(matches, 0) AS total_item")
            .selectExpr("*", "(total_item + size - 1) div size AS total_page")
        )

    def pages(self) -> DataFrame:
        """Return the contacts on each call's page, with ``match_no`` giving their rank by id across all pages."""
        if not self._in_id_order:
            raise ValueError(
                "Pages are in id order, so 'id' must be among the shown columns."
            )
        page_slice_sql = f"slice({_matching_sql(self._visible)}, int(first_place), int(last_place - first_place + 1))"
        # For a single-chunk book, its size is a safe upper bound on the match count: the slice stops at the last match.
        regular_user_chunks = _filter_overlapping_page(
            self._quiet_calls.selectExpr("*", "0L AS earlier", "book_size AS matches")
        )
        return (
            union_by_name(
                [self._with_contacts(self._page_shelves()), regular_user_chunks]
            )
            .selectExpr(
                "call_id",
                "earlier + first_place AS first_no",
                f"posexplode({page_slice_sql}) AS (place, contact)",
            )
            .selectExpr("call_id", "first_no + place AS match_no", "contact.*")
        )

    def _page_shelves(self) -> DataFrame:
        """Join each call to the chunks that overlap its page, with the range of matches to read from each.

        Match offsets are binned into segments (``stretch``), so a call joins only to chunks near its page offset.
        """
        offset_sql = f"sum(matches) OVER (PARTITION BY {', '.join(SEARCH_KEY)} ORDER BY shelf) - matches"
        segments_sql = f"sequence((earlier - {MAX_PAGE_SIZE}) div {_SEGMENT_SIZE}, (earlier + matches) div {_SEGMENT_SIZE})"
        chunks = self._counts.selectExpr("*", f"{offset_sql} AS earlier").selectExpr(
            "*", f"explode({segments_sql}) AS stretch"
        )
        calls = self._searches.selectExpr(
            "*", f"{_PAGE_OFFSET_SQL} div {_SEGMENT_SIZE} AS stretch"
        )
        return _filter_overlapping_page(
            skew_join(calls, chunks, [*SEARCH_KEY, "stretch"])
        )

    @cached_property
    def _counts(self) -> DataFrame:
        """The non-zero match counts (``matches``) per result set and chunk."""
        match_counts = with_column_evaluated_once(
            self._shelves_to_try(), "matches", size(expr(_matching_sql()))
        )
        return match_counts.filter("matches > 0").select(
            *SEARCH_KEY, "gram", "shelf", "matches"
        )

    def _shelves_to_try(self) -> DataFrame:
        """Join each distinct hot-user search to its gram's chunks, dropping it if no contact has that gram."""
        return self._with_contacts(
            skew_join(
                self._shelves.select(*_CHUNK_KEY),
                hint_shuffle_join(self._lookups),
                _GRAM_KEY,
            )
        )

    def _with_contacts(self, chunk_lookups: DataFrame) -> DataFrame:
        """Add the ``contacts`` of the chunk each row references, and prepare the row's terms for matching.

        A shuffle join is forced even if the chunks are small enough to broadcast. The lookups are small in
        bytes but expensive to process, and would otherwise all end up in one task.
        """
        chunks = self._shelves.select(*_CHUNK_KEY, "contacts").hint("merge")
        return _with_prepared_terms(skew_join(chunk_lookups, chunks, _CHUNK_KEY))


class HistorySearch(ContactSearch):
    """Point-in-time contact search: each call sees the versions with ``valid_from <= call_id < valid_to``.

    Identical searches are still evaluated once, and per-call counts come from a running total of match count
    deltas. To avoid counting every chunk for every call, chunks are grouped hierarchically by the leading bits
    of their numbers: a call counts at most sixteen groups, then descends only into those that overlap its page.
    """

    _listing = ("call_id",)
    _visible = "c.valid_from <= call_id AND call_id < c.valid_to"

    def __init__(
        self,
        searches: DataFrame,
        versions: DataFrame,
        bucket: Bucketing,
        shelf_size: int = CHUNK_SIZE,
    ):
        super().__init__(searches, versions, shelf_size)
        self._bucket = bucket(col("call_id"))
        self._steps = checkpoint(
            self._shelves_to_try()
            .selectExpr(
                *SEARCH_KEY, "gram", "shelf", f"explode({_matching_sql()}) AS c"
            )
            .selectExpr(
                *SEARCH_KEY,
                "gram",
                "shelf",
                "stack(2, c.valid_from, 1, c.valid_to, -1) AS (call_id, step)",
            )
            .filter(f"call_id < {MAX_POSITION}")
            .groupBy(*SEARCH_KEY, "gram", "shelf", "call_id")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
        )
        chunk_bitmask = self._steps.agg(bit_or("shelf")).first()[0] or 0
        set_bits = [
            bit for bit in range(chunk_bitmask.bit_length()) if chunk_bitmask >> bit & 1
        ]
        # Number of low bits dropped at each level: all at the root (a single group) and none at the leaves.
        self._shifts = [63, *reversed(set_bits[_BITS_PER_LEVEL::_BITS_PER_LEVEL]), 0]

    @cached_property
    def _counts(self) -> DataFrame:
        return self._count_within(
            self._searches.selectExpr("*", "0L AS shelf", "0L AS earlier"),
            *self._shifts[:2],
        )

    def _page_shelves(self) -> DataFrame:
        groups = _filter_overlapping_page(self._counts)
        for parent_shift, child_shift in pairwise(self._shifts[1:]):
            groups = _filter_overlapping_page(
                self._count_within(groups, parent_shift, child_shift)
            )
        return groups

    def _count_within(
        self, groups: DataFrame, parent_shift: int, child_shift: int
    ) -> DataFrame:
        """Expand each call's chunk groups one level, with each child's count (``matches``) and offset (``earlier``)."""
        child_keys = [*SEARCH_KEY, "gram", "outer", "shelf"]
        group_ids = {
            "outer": shiftright("shelf", parent_shift),
            "shelf": shiftright("shelf", child_shift),
        }
        deltas = (
            self._steps.withColumns(group_ids)
            .groupBy(*child_keys, "call_id")
            .agg(F.sum("step").alias("step"))
        )
        calls = groups.select(
            *self._searches.columns, col("shelf").alias("outer"), "earlier"
        )
        count_queries = skew_join(
            calls,
            hint_shuffle_join(deltas.select(*child_keys).distinct()),
            [*SEARCH_KEY, "outer"],
        )
        events = deltas.unionByName(count_queries, allowMissingColumns=True)
        offset_window = Window.partitionBy("call_id", "outer").orderBy("shelf")
        return checkpoint(
            with_running_total(
                events, "matches", col("step"), child_keys, ["call_id"], self._bucket
            )
            .filter("step IS NULL AND matches > 0")
            .withColumn(
                "earlier",
                col("earlier") + F.sum("matches").over(offset_window) - col("matches"),
            )
        )


def _with_prepared_terms(df: DataFrame) -> DataFrame:
    """Prepare each row's terms for matching once per chunk rather than once per contact."""
    prepared_terms_sql = ", ".join(
        f"{patterns.prepare_term_sql(term)} AS {term}" for term in TERM_FIELDS
    )
    return with_column_evaluated_once(
        df, "prepared", expr(f"struct({prepared_terms_sql})")
    )


def _filter_overlapping_page(counts: DataFrame) -> DataFrame:
    """Keep rows whose ``matches`` overlap the call's page, adding the first and last position of the overlap."""
    return (
        counts.withColumn(
            "first_place", expr(f"greatest({_PAGE_OFFSET_SQL} - earlier + 1, 1)")
        )
        .withColumn(
            "last_place", expr(f"least({_PAGE_OFFSET_SQL} - earlier + size, matches)")
        )
        .filter("first_place <= last_place")
    )


def _compute_user_stats(
    searches: DataFrame, contacts: DataFrame, shelf_size: int
) -> DataFrame:
    """Compute each user's ``book_size``, number of ``calls``, ``busy`` flag and number of id ``ranges``.

    A contact book larger than half a shuffle partition is range-partitioned by id so that no single task has to
    sort all of it. Regardless of table size, there are fewer than two such books per partition.
    """
    num_partitions = int(contacts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_threshold = max(shelf_size, contacts.count() // (2 * num_partitions))
    return (
        contacts.selectExpr("user_id", "false AS is_call")
        .union(searches.selectExpr("user_id", "true AS is_call"))
        .groupBy("user_id")
        .agg(
            expr("count_if(NOT is_call) AS book_size"),
            expr("count_if(is_call) AS calls"),
        )
        .withColumn("busy", greatest("book_size", "calls") > shelf_size)
        .withColumn(
            "ranges",
            when(col("book_size") > split_threshold, num_partitions).otherwise(1),
        )
    )


def _assign_id_ranges(
    contacts: DataFrame, user_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pack ``columns`` into a ``contact`` struct and assign its ``id_range`` (0 unless range-partitioned)."""
    split_user_ids = [
        user.user_id for user in user_stats.filter("ranges > 1").collect()
    ]
    id_range = when(
        col("user_id").isin(split_user_ids),
        build_range_bucketer(contacts, "id")(col("id")),
    ).otherwise(0)
    return contacts.select(
        "user_id", id_range.alias("id_range"), struct(*columns).alias("contact")
    )


def _join_book_chunks(
    df: DataFrame, bucketed_contacts: DataFrame, shelf_size: int
) -> DataFrame:
    """Left-join each row to all chunks of its user's contact book; ``contacts`` is null if there are none.

    The join reuses the chunking shuffle and therefore can't split a hot key, so ``df`` must have few rows per user.
    """
    df, index_entries = (
        table.withColumn("gram", lit("")) for table in (df, bucketed_contacts)
    )
    chunks = _chunk_contacts(
        _prefilter_by_gram(index_entries, df), ["user_id"], shelf_size
    )
    rows_by_range = df.withColumn(
        "id_range", expr("explode_outer(sequence(0, ranges - 1))")
    )
    return rows_by_range.join(
        hint_shuffle_join(chunks), ["user_id", "id_range"], "left"
    )


def _candidate_grams(searches: DataFrame) -> DataFrame:
    """Return one row per distinct search and ``gram`` that could serve as its index key.

    Each gram is prefixed with its ``kind``: two digits encoding the term index and the gram size.
    """
    terms_sql = f"transform(array({', '.join(TERM_FIELDS)}), (term, term_no) -> struct(term, term_no))"
    return (
        searches.select(*SEARCH_KEY, "book_size", "ranges")
        .distinct()
        .selectExpr(
            "*", f"inline_outer(filter({terms_sql}, given -> given.term != ''))"
        )
        .selectExpr("*", f"{patterns.gram_size_sql('term')} AS gram_size")
        .selectExpr(
            "*", f"explode_outer({patterns.term_grams_sql('term', 'gram_size')}) AS run"
        )
        .selectExpr(
            "*",
            "coalesce(concat(term_no, gram_size), '') AS kind",
            "concat_ws('', kind, run) AS gram",
        )
        .select(*SEARCH_KEY, "book_size", "ranges", "kind", "gram")
    )


def _index_by_gram(book_chunks: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``contact`` and ``gram``, for the gram kinds its user searches."""
    gram_cases_sql = " ".join(
        f"WHEN '{term_index}' THEN {patterns.text_grams_sql(fields, 'int(right(kind, 1))')}"
        for term_index, fields in enumerate(TERM_FIELDS.values())
    )
    return (
        book_chunks.withColumn("contact", explode("contacts"))
        .select("*", "contact.*", explode("kinds").alias("kind"))
        .withColumn("run", expr(f"explode(CASE left(kind, 1) {gram_cases_sql} END)"))
        .selectExpr("user_id", "concat(kind, run) AS gram", "id_range", "contact")
    )


def _choose_grams(candidates: DataFrame, book_chunks: DataFrame) -> DataFrame:
    """Choose each search's most selective ``gram``, or '' if the comparisons saved don't cover the copy cost.

    Savings are summed across searches with the same most selective gram, which amortises the cost of indexing it.
    """
    gram_counts = (
        _prefilter_by_gram(_index_by_gram(book_chunks), candidates)
        .groupBy(*_GRAM_KEY)
        .count()
    )
    rarest_grams = checkpoint(
        skew_join(candidates, hint_shuffle_join(gram_counts), _GRAM_KEY, "left")
        .groupBy(*SEARCH_KEY, "book_size")
        .agg(expr("min(struct(coalesce(count, 0) AS stocked, gram)) AS rarest"))
        .select(*SEARCH_KEY, "book_size", "rarest.*")
    )
    index_decisions = rarest_grams.groupBy(*_GRAM_KEY).agg(
        expr(f"sum(book_size - stocked) >= {_COPY_COST} * max(stocked) AS pays")
    )
    return skew_join(
        rarest_grams, hint_shuffle_join(index_decisions), _GRAM_KEY
    ).selectExpr(*SEARCH_KEY, "if(pays, gram, '') AS gram")


def _build_gram_chunks(
    book_chunks: DataFrame, lookups: DataFrame, shelf_size: int
) -> DataFrame:
    """Build the index chunks for the selected grams, excluding ''."""
    index_entries = _prefilter_by_gram(_index_by_gram(book_chunks), lookups)
    selected_entries = skew_join(
        index_entries,
        hint_shuffle_join(lookups.select(*_GRAM_KEY).distinct()),
        _GRAM_KEY,
        "left_semi",
    )
    return _chunk_contacts(selected_entries, _GRAM_KEY, shelf_size)


def _prefilter_by_gram(index_entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Bloom-filter entries by the (user, gram) keys in ``lookups``, without a shuffle. May keep false positives."""
    key_hash = xxhash64(*_GRAM_KEY)
    index_entries = with_column_evaluated_once(index_entries, "hashed_gram", key_hash)
    lookups = lookups.withColumn("hashed_gram", key_hash)
    return bloom_semi_join(index_entries, lookups, "hashed_gram").drop("hashed_gram")


def _chunk_contacts(
    index_entries: DataFrame, keys: Sequence[str], shelf_size: int
) -> DataFrame:
    """Group each key's ``contacts`` into chunks, numbered in id order if the contact struct includes ``id``."""
    row_index_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)}, id_range ORDER BY contact) - 1"
    return (
        index_entries.withColumn(
            "in_range", expr(f"({row_index_sql}) div {shelf_size}")
        )
        .groupBy(*keys, "id_range", "in_range")
        .agg(expr("sort_array(collect_list(contact)) AS contacts"))
        .selectExpr(
            *keys,
            "id_range",
            "shiftleft(bigint(id_range), 32) + in_range AS shelf",
            "contacts",
        )
    )


def _matching_sql(visibility_sql: str = "true") -> str:
    """Return SQL that filters a chunk's contacts by the search in the same row, preserving id order."""

    def build_term_predicate(term: str) -> str:
        field_predicates = [
            patterns.contains_term_sql(f"c.{field}", f"prepared.{term}")
            for field in TERM_FIELDS[term]
        ]
        return f"({term} = '' OR {' OR '.join(field_predicates)})"

    return f"filter(contacts, c -> {visibility_sql} AND {' AND '.join(map(build_term_predicate, TERM_FIELDS))})"
