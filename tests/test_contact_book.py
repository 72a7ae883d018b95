"""Tests for contact book bulk changes, search and replay. All users and credentials are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, raise_error

from logweir.jobs.contact_book import apply_calls
from logweir.operators import bloom
from logweir.operators.contacts import auth, cascade, changes, reads, users
from logweir.operators.contacts.model import CONTACT, ContactBook
from logweir.operators.contacts.replay import replay_calls
from logweir.operators.contacts.search import (
    CHUNK_SIZE,
    ContactSearch,
    HistorySearch,
    valid_searches,
)
from logweir.operators.ordered import build_range_bucketer
from logweir.plans.contact_reads import (
    SEARCH_CONTACTS_SQL,
    SEARCH_PAGE_TOTALS_SQL,
    search_contacts,
    search_page_totals,
)
from logweir.sources.results import ResultFolder
from logweir.sources.tables import read_contact_book, read_table
from tests.awkward_tables import write_tables
from tests.made_up import (
    make_address,
    make_api_call,
    make_contact,
    generate_high_contention_workload,
    user,
    make_uuid,
)
from tests.one_by_one import NEW_TOKEN, ReferenceService, responses_by_call
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    broadcast_joins,
    create_df,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)

# Splits even the smallest contact books into multiple chunks.
SMALL_BLOCK_SIZE = 2
CONTACT_BODY = {"first_name": "New", "email": "new@mail.example"}


@pytest.fixture
def book(spark) -> ContactBook:
    return ContactBook(
        create_df(
            spark,
            [user("ann"), user("bo"), user("cy", "t-bo"), user("out", "")],
            "app_users",
        ),
        create_df(
            spark,
            [
                make_contact(1, "ann", first_name="a" * 99),
                make_contact(2, "bo"),
                make_contact(3, "cy"),
            ],
            "contacts",
        ),
        create_df(spark, [make_address(1, 1), make_address(2, 2)], "addresses"),
    )


def test_empty_token_is_rejected_and_shared_token_resolves_to_smallest_id(spark, book):
    calls_df = create_df(
        spark,
        [
            {**make_api_call(1, "get_user"), "token": ""},
            make_api_call(2, "get_user", "bo"),
        ],
        "api_calls",
    )
    resolved_df = auth.resolve_tokens(calls_df, book.users)
    assert_rows_equal(
        resolved_df.select("status", "user_id"), [("unauthorized", None), ("ok", "bo")]
    )


def test_registration_reports_rejection_reasons_and_is_idempotent(spark, book):
    attempts = [("x", ""), ("x", "p"), ("x", "q"), ("ann", "r")]
    bodies = [
        {"id": user_id, "password": password, "name": "N"}
        for user_id, password in attempts
    ]
    calls_df = create_df(
        spark,
        [make_api_call(n, "register_user", body=body) for n, body in enumerate(bodies)],
        "api_calls",
    )
    result = users.register_users(book, calls_df)
    assert_rows_equal(
        result.refused.select("call_id", "reason"),
        [(0, "invalid"), (2, "conflict"), (3, "conflict")],
    )
    assert collect_sorted_tuples(
        result.users.filter("id = 'x'").select("password", "token")
    ) == [("p", None)]
    assert_rows_equal(
        users.register_users(book._replace(users=result.users), calls_df).users,
        result.users,
    )


def test_patch_ignores_null_and_empty_fields(spark, book):
    bodies = [
        {"name": " ", "password": "p1"},
        {"name": "", "password": None},
        {"name": "n" * 101},
    ]
    calls = [
        make_api_call(n, "patch_user", "ann", body=body)
        for n, body in enumerate(bodies)
    ] + [make_api_call(9, "patch_user")]
    result = users.patch_users(book, create_df(spark, calls, "api_calls"))
    assert collect_sorted_tuples(
        result.users.filter("id = 'ann'").select("name", "password", "updated_at")
    ) == [(" ", "p1", 1001)]
    assert_rows_equal(
        result.refused.select("call_id", "reason"),
        [(2, "invalid"), (9, "unauthorized")],
    )


def test_deleted_contact_id_can_be_reused_without_restoring_addresses(spark, book):
    steps = [("create", "bo"), ("delete", "bo"), ("delete", "ann"), ("create", "bo")]
    steps += [("update", "ann"), ("update", None)]
    calls = [
        make_api_call(
            n, f"{action}_contact", user_id, contact_id=make_uuid(1), body=CONTACT_BODY
        )
        for n, (action, user_id) in enumerate(steps)
    ]
    result = changes.merge_contact_changes(
        book,
        create_df(
            spark, [*calls, make_api_call(9, "create_contact", "bo")], "api_calls"
        ),
    )
    expected_reasons = [
        (0, "conflict"),
        (1, "not_found"),
        (4, "not_found"),
        (5, "unauthorized"),
        (9, "invalid"),
    ]
    assert_rows_equal(result.refused.select("call_id", "reason"), expected_reasons)
    assert collect_sorted_tuples(result.contacts)[0] == (
        make_uuid(1),
        "New",
        "",
        "new@mail.example",
        "",
        "bo",
        1003,
        1003,
    )
    assert collect_sorted_tuples(result.addresses.select("id")) == [(make_uuid(2),)]


def test_contact_id_can_be_created_and_deleted_repeatedly(spark, book):
    steps = [
        ("delete", "ann"),
        ("create", "bo"),
        ("create", "ann"),
        ("delete", "bo"),
        ("create", "ann"),
    ] * 500
    calls = [
        make_api_call(
            n, f"{action}_contact", user_id, contact_id=make_uuid(1), body=CONTACT_BODY
        )
        for n, (action, user_id) in enumerate(steps)
    ]
    result = changes.merge_contact_changes(book, create_df(spark, calls, "api_calls"))
    assert_rows_equal(
        result.refused.select("call_id", "reason"),
        [(n, "conflict") for n in range(2, 2500, 5)],
    )
    assert collect_sorted_tuples(result.contacts)[0][-3:] == (
        "ann",
        calls[-1]["called_at"],
        calls[-1]["called_at"],
    )


def test_delete_batch_is_idempotent_with_shared_token(spark, book, tmp_path):
    calls_df = create_df(spark, [make_api_call(1, "delete_user", "bo")], "api_calls")
    for _ in range(2):
        output = apply_calls(cascade.cascade_deletes, book, calls_df, str(tmp_path))
        assert_rows_equal(
            output.read("users").select("id"), [("ann",), ("cy",), ("out",)]
        )
        assert_rows_equal(
            output.read("contacts").select("user_id"), [("ann",), ("cy",)]
        )
        assert_rows_equal(output.read("addresses").select("id"), [(make_uuid(1),)])


def test_resubmitted_batch_applies_only_late_arriving_call(spark, book, tmp_path):
    original_call = make_api_call(5, "delete_user", "bo")
    late_call = make_api_call(2, "delete_contact", "ann", contact_id=make_uuid(1))
    for batch in ([original_call], [original_call, late_call]):
        output = apply_calls(
            cascade.cascade_deletes,
            book,
            create_df(spark, batch, "api_calls"),
            str(tmp_path),
        )
    assert_rows_equal(output.read("users").select("id"), [("ann",), ("cy",), ("out",)])
    expected_deletes = [
        ("user", 5),
        ("contact", 5),
        ("address", 5),
        ("contact", 2),
        ("address", 2),
    ]
    assert_rows_equal(
        output.read("removed").select("entity", "call_id"), expected_deletes
    )
    reused_id_df = create_df(
        spark, [make_api_call(5, "delete_user", "ann")], "api_calls"
    )
    with pytest.raises(ValueError, match=r"already applied under ids such as \[5\]"):
        apply_calls(cascade.cascade_deletes, book, reused_id_df, str(tmp_path))


def test_batches_apply_incrementally_and_atomically(spark, book, tmp_path):
    def make_registration(user_id: str):
        body = {"id": user_id, "password": "p", "name": "N"}
        return create_df(
            spark,
            [make_api_call(ord(user_id), "register_user", body=body)],
            "api_calls",
        )

    def fail_on_write(tables, calls_df):
        return users.UserChanges(
            tables.users.limit(0),
            calls_df.select(raise_error("no space").cast("int").alias("x")),
        )

    for user_id in "xy":
        apply_calls(
            users.register_users, book, make_registration(user_id), str(tmp_path)
        )
    with pytest.raises((PySparkException, Py4JJavaError), match="no space"):
        apply_calls(fail_on_write, book, make_registration("z"), str(tmp_path))
    assert ResultFolder(spark, str(tmp_path)).read("users").count() == 6


def test_chunked_and_indexed_search_matches_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, generate_high_contention_workload(seed=2, calls=4000)
    )
    tables = read_contact_book(spark, data_dir)
    calls_df = auth.user_calls(
        read_table(spark, data_dir, "api_calls"), tables.users, "search_contacts"
    )
    search = ContactSearch(valid_searches(calls_df), tables.contacts, SMALL_BLOCK_SIZE)
    assert_matches_sql(search.totals(), SEARCH_PAGE_TOTALS_SQL, data_dir)
    pages_df = search.pages().selectExpr("call_id", "match_no", "id AS contact_id")
    assert_matches_sql(
        pages_df,
        f"SELECT call_id, match_no, contact_id FROM ({SEARCH_CONTACTS_SQL})",
        data_dir,
    )


def test_search_paginates_large_contact_book(spark, book):
    contacts_df = create_df(
        spark,
        [make_contact(n, "ann", first_name="xy"[n % 2]) for n in range(2400)],
        "contacts",
    )
    page_requests = [
        (page, size) for size in (7, 100) for page in range(1, 1200 // size + 3)
    ]
    filters = [
        {"name": "y", "page": page, "size": size} for page, size in page_requests
    ]
    calls_df = create_df(
        spark,
        [
            make_api_call(n, "search_contacts", "ann", filters=f)
            for n, f in enumerate(filters)
        ],
        "api_calls",
    )
    expected = [
        (call_id, match_no, make_uuid(2 * match_no - 1))
        for call_id, (page, size) in enumerate(page_requests)
        for match_no in range((page - 1) * size + 1, min(page * size, 1200) + 1)
    ]
    pages_df = ContactSearch(
        valid_searches(auth.user_calls(calls_df, book.users)), contacts_df
    ).pages()
    assert_rows_equal(pages_df.select("call_id", "match_no", "id"), expected)


def test_history_search_returns_point_in_time_results(spark):
    rng = random.Random(1)
    validity_intervals = [
        (make_uuid(n), *sorted(rng.sample(range(0, 2000, 2), 2))) for n in range(3000)
    ]
    rows = [
        (key, "ann", "x", "", "", "", valid_from, valid_to)
        for key, valid_from, valid_to in validity_intervals
    ]
    string_fields_ddl = ", ".join(
        f"{name} STRING" for name in ("id", "user_id", *CONTACT.fields)
    )
    versions_df = create_df(
        spark, rows, f"{string_fields_ddl}, valid_from BIGINT, valid_to BIGINT"
    )
    page_requests = {
        call_id: {"page": rng.randint(1, 20), "size": rng.choice([1, 9, 100])}
        for call_id in range(1, 2000, 14)
    }
    calls_df = create_df(
        spark,
        [
            make_api_call(call_id, "search_contacts", filters=paging)
            for call_id, paging in page_requests.items()
        ],
        "api_calls",
    )
    searches_df = valid_searches(calls_df.withColumn("user_id", lit("ann")))
    search = HistorySearch(
        searches_df,
        versions_df,
        build_range_bucketer(calls_df, "call_id"),
        SMALL_BLOCK_SIZE,
    )

    active_keys = {
        call_id: [
            key
            for key, valid_from, valid_to in validity_intervals
            if valid_from <= call_id < valid_to
        ]
        for call_id in page_requests
    }
    expected_page_rows = [
        (call_id, index + 1, key)
        for call_id, paging in page_requests.items()
        for index, key in enumerate(active_keys[call_id])
        if index // paging["size"] + 1 == paging["page"]
    ]
    assert_rows_equal(
        search.totals().select("call_id", "total_item"),
        [(call_id, len(keys)) for call_id, keys in active_keys.items()],
    )
    assert_rows_equal(
        search.pages().select("call_id", "match_no", "id"), expected_page_rows
    )


def test_short_terms_scan_only_contacts_containing_their_text(spark, book):
    names = [*["plain"] * 900, "abxcd", "cd", "cdab", "a", "é", "a long first name"]
    contacts_df = create_df(
        spark,
        [make_contact(n, "ann", first_name=name) for n, name in enumerate(names)],
        "contacts",
    )
    candidate_and_match_counts = {
        "ab_cd": (2, 1),
        "é": (1, 1),
        "%q%p": (0, 0),
        "______%": (1, 1),
    }
    calls = [
        make_api_call(n, "search_contacts", "ann", filters={"name": term})
        for n, term in enumerate(candidate_and_match_counts)
    ]
    search = ContactSearch(
        valid_searches(
            auth.user_calls(create_df(spark, calls, "api_calls"), book.users)
        ),
        contacts_df,
    )
    candidate_counts_df = (
        search._shelves_to_try().groupBy("name_term").agg(F.sum(F.size("contacts")))
    )
    assert_rows_equal(
        candidate_counts_df,
        [
            (term, count)
            for term, (count, _) in candidate_and_match_counts.items()
            if count
        ],
    )
    assert_rows_equal(
        search.totals().select("call_id", "total_item"),
        enumerate(n for _, n in candidate_and_match_counts.values()),
    )


def test_wildcard_heavy_term_avoids_catastrophic_backtracking(spark, book):
    calls = [
        make_api_call(n, "search_contacts", "ann", filters={"name": "a%" * 40 + suffix})
        for n, suffix in enumerate("ab")
    ]
    search = ContactSearch(
        valid_searches(
            auth.user_calls(create_df(spark, calls, "api_calls"), book.users)
        ),
        book.contacts,
    )
    assert_rows_equal(search.totals().select("call_id", "total_item"), [(0, 1), (1, 0)])


def make_name_searches(spark, requests):
    """Build a DataFrame with one name search per ``(user_id, term, page, size)``, with call IDs starting at 0."""
    rows = [
        (n, user_id, term, "", "", page, size)
        for n, (user_id, term, page, size) in enumerate(requests)
    ]
    term_fields_ddl = "name_term STRING, email_term STRING, phone_term STRING"
    return create_df(
        spark,
        rows,
        f"call_id BIGINT, user_id STRING, {term_fields_ddl}, page INT, size INT",
    )


def test_ngrams_are_indexed_only_when_they_reduce_scan_cost(spark):
    names = [*["plain"] * 540, *["tenth"] * 59, "rare"]
    rows = [
        make_contact(n, user_id, first_name=name)
        for user_id in ("ann", "bo")
        for n, name in enumerate(names)
    ]
    contacts_df = create_df(
        spark, [*rows, make_contact(1, "cy", first_name="rare")], "contacts"
    )
    requests = [
        (user_id, term, 1, 10)
        for user_id in ("ann", "cy")
        for term in ("plain", "ten", "rare")
    ]
    requests += [("bo", "ten" + "%" * n, 1, 10) for n in range(9)]
    search = ContactSearch(make_name_searches(spark, requests), contacts_df)
    index_sizes_df = search._shelves.groupBy("user_id").agg(F.sum(F.size("contacts")))
    assert_rows_equal(index_sizes_df, [("ann", 600 + 1), ("bo", 600 + 59)])
    assert_rows_equal(
        search.totals().select("call_id", "total_item"),
        enumerate([540, 59, 1, 0, 0, 1, *[59] * 9]),
    )


def test_many_identical_searches_on_small_book_are_deduplicated(spark, book):
    search = ContactSearch(
        make_name_searches(spark, [("ann", "a", 1, 10)] * 2000), book.contacts
    )
    assert (search._quiet_calls.count(), search._shelves_to_try().count()) == (0, 1)
    assert_rows_equal(search.totals().groupBy("total_item").count(), [(1, 2000)])


def test_search_pages_prune_unused_columns(spark, sample_data):
    assert "created_at" not in get_physical_plan(search_contacts(spark, sample_data))


def test_search_totals_project_only_searched_fields(spark, sample_data):
    plan = get_physical_plan(search_page_totals(spark, sample_data))
    assert set(re.findall(r"contacts:array<struct<(.*?)>", plan)) == {
        ",".join(f"{f}:string" for f in CONTACT.fields)
    }


@pytest.mark.parametrize("shelf_size", [SMALL_BLOCK_SIZE, CHUNK_SIZE])
def test_search_without_id_column_counts_duplicates_but_cannot_paginate(
    spark, shelf_size
):
    rows = [
        *[make_contact(n, "ann", first_name="x") for n in (1, 1, 2)],
        make_contact(3, "ann"),
        make_contact(4, "ann"),
    ]
    searches_df = make_name_searches(
        spark, [("ann", "", 1, 2), ("ann", "x", 9, 2), ("bo", "", 1, 2)]
    )
    search = ContactSearch(
        searches_df, create_df(spark, rows, "contacts"), shelf_size, shown=[]
    )
    assert_rows_equal(
        search.totals(), [(0, 1, 2, 5, 3), (1, 9, 2, 3, 2), (2, 1, 2, 0, 0)]
    )
    with pytest.raises(ValueError, match="id order"):
        search.pages()


@pytest.mark.parametrize("shelf_size", [SMALL_BLOCK_SIZE, CHUNK_SIZE])
def test_search_handles_null_fields_duplicate_ids_and_missing_books(spark, shelf_size):
    duplicate = make_contact(2, "ann", last_name="x")
    same_id_contacts = [
        make_contact(4, "ann", first_name=name) for name in ("xb", "xa")
    ]
    rows = [
        *same_id_contacts,
        duplicate,
        duplicate,
        make_contact(1, "ann"),
        make_contact(3, "ann", first_name=""),
    ]
    contacts_df = create_df(
        spark, [*rows, make_contact(5, None, first_name="x")], "contacts"
    )
    requests = [
        ("ann", "", 1, 3),
        ("ann", "%", 2, 2),
        ("ann", "x", 2, 3),
        ("ann", "x", 2**31 - 1, 100),
    ]
    requests += [("bo", "", 1, 10), (None, "x", 1, 10)]
    search = ContactSearch(make_name_searches(spark, requests), contacts_df, shelf_size)
    expected_totals = [(0, 6, 2), (1, 5, 3), (2, 4, 2), (3, 4, 1), (4, 0, 0), (5, 0, 0)]
    assert_rows_equal(
        search.totals().select("call_id", "total_item", "total_page"), expected_totals
    )
    page_rows = [
        (0, 1, 1, None),
        (0, 2, 2, None),
        (0, 3, 2, None),
        (1, 3, 3, ""),
        (1, 4, 4, "xa"),
        (2, 4, 4, "xb"),
    ]
    expected = [
        (call_id, match_no, make_uuid(key), name)
        for call_id, match_no, key, name in page_rows
    ]
    assert_rows_equal(
        search.pages().select("call_id", "match_no", "id", "first_name"), expected
    )


def test_search_matches_sql_with_saturated_bloom_filter(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(bloom, "_WORDS", 1)
    tables = read_contact_book(spark, sample_data)
    calls_df = auth.user_calls(
        read_table(spark, sample_data, "api_calls"), tables.users, "search_contacts"
    )
    search = ContactSearch(valid_searches(calls_df), tables.contacts, shelf_size=20)
    assert_matches_sql(search.totals(), SEARCH_PAGE_TOTALS_SQL, sample_data)
    pages_df = search.pages().selectExpr(
        "call_id", "match_no", "id AS contact_id", *CONTACT.fields
    )
    assert_matches_sql(pages_df, SEARCH_CONTACTS_SQL, sample_data)


def test_document_parts_have_bounded_size_and_contain_each_address_once(spark, book):
    addresses_df = create_df(
        spark, [make_address(n, 1) for n in range(500)], "addresses"
    )
    parts = collect_records(
        reads.contact_document_parts(book.contacts, addresses_df, part_size=50)
    )
    assert sorted((row["parts"], row["part"]) for row in parts) == [
        (1, 1),
        (1, 1),
        *[(10, n) for n in range(1, 11)],
    ]
    assert max(len(row["addresses"]) for row in parts) < 100
    assert sorted(address["id"] for row in parts for address in row["addresses"]) == [
        make_uuid(n) for n in range(500)
    ]


def test_replay_broadcasts_only_search_ngrams(spark, tmp_path):
    calls = [
        make_api_call(1, "search_contacts", "ann"),
        make_api_call(2, "list_addresses", "ann", contact_id=make_uuid(1)),
    ]
    tables = {
        "app_users": [user("ann")],
        "contacts": [make_contact(1, "ann")],
        "api_calls": calls,
    }
    data_dir = write_tables(tmp_path, tables)
    with broadcast_joins(spark) as joins:
        book = read_contact_book(spark, data_dir)
        calls_df = read_table(spark, data_dir, "api_calls")
        responses_df = apply_calls(
            replay_calls, book, calls_df, str(tmp_path / "out")
        ).read("responses")
    assert_rows_equal(
        responses_df.select("call_id", "status", "total_item"),
        [(1, 200, 1), (2, 200, 0)],
    )
    assert [
        join for join in joins if "gram#" not in join or "LeftSemi" not in join
    ] == []


def test_replay_matches_sequential_reference(spark, tmp_path):
    tables = generate_high_contention_workload(seed=3, calls=4000)
    data_dir = write_tables(tmp_path, tables)
    reference = ReferenceService(tables)
    calls_df = read_table(spark, data_dir, "api_calls")
    replay = replay_calls(
        read_contact_book(spark, data_dir), calls_df, shelf_size=SMALL_BLOCK_SIZE
    )

    assert {status for _, status, _, _ in reference.responses.values()} == {
        200,
        400,
        401,
        404,
        409,
    }
    assert responses_by_call(replay.responses) == reference.responses
    assert {
        row["id"]: row for row in collect_records(replay.contacts)
    } == reference.contacts
    assert {
        row["id"]: row for row in collect_records(replay.addresses)
    } == reference.addresses

    items = sorted(
        (row["call_id"], row["id"], row["data"])
        for row in collect_records(replay.response_items)
    )
    expected_items = [
        (call_id, item) for call_id, page in reference.items.items() for item in page
    ]
    assert [(call_id, json.loads(data)) for call_id, _, data in items] == expected_items

    final_users = {row["id"]: row for row in collect_records(replay.users)}
    issued_tokens = [
        row["token"] for row in final_users.values() if len(row["token"] or "") == 64
    ]
    assert issued_tokens and len(issued_tokens) == len(set(issued_tokens))
    masked_users = {
        user_id: {**row, "token": NEW_TOKEN} if row["token"] in issued_tokens else row
        for user_id, row in final_users.items()
    }
    assert masked_users == reference.users


def test_shared_token_resolves_to_next_user_after_revocation(spark, book):
    shared_token_book = book._replace(
        users=create_df(
            spark, [user(user_id, "t-all") for user_id in "abcdef"], "app_users"
        )
    )
    steps = [
        "login",
        "logout",
        "get_user",
        "delete_user",
        "patch_user",
        "login",
        "get_user",
    ]
    bodies = {
        0: {"id": "b", "password": "p0"},
        4: {"password": "new"},
        5: {"id": "d", "password": "new"},
    }
    calls = [
        make_api_call(n, operation, "all", body=bodies.get(n))
        for n, operation in enumerate(steps)
    ]
    replay = replay_calls(shared_token_book, create_df(spark, calls, "api_calls"))
    expected_user_ids = [None, "a", "c", "c", "d", None, "e"]
    assert_rows_equal(
        replay.responses.select("call_id", "user_id", "status"),
        [(*pair, 200) for pair in enumerate(expected_user_ids)],
    )
    assert_rows_equal(
        replay.users.select("id", length("token")),
        [("a", 0), ("b", 64), ("d", 64), ("e", 5), ("f", 5)],
    )
