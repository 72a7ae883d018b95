"""Tests for interdependent logins, logouts and password changes. All users and credentials are synthetic."""

from __future__ import annotations

from itertools import combinations, pairwise

from logweir.operators.contacts import accounts
from logweir.operators.contacts.replay import replay_calls
from logweir.operators.joins import split_into_dyadic_intervals
from logweir.operators.ordered import build_range_bucketer
from logweir.sources.tables import read_contact_book, read_table
from tests.awkward_tables import write_tables
from tests.made_up import make_api_call, generate_high_contention_workload, user
from tests.one_by_one import NEW_TOKEN, ReferenceService, responses_by_call
from tests.support import assert_rows_equal, broadcast_joins, create_df, collect_records


def build_history_and_authorise(spark, users: list[dict], calls: list[dict]):
    calls_df = create_df(spark, calls, "session_calls")
    history = accounts.account_history(
        create_df(spark, users, "app_users"),
        calls_df,
        "secret",
        build_range_bucketer(calls_df, "call_id"),
    )
    return history, history.authorise(calls_df)


def test_session_replay_matches_sequential_reference(spark, tmp_path):
    tables = generate_high_contention_workload(seed=4)
    data_dir = write_tables(tmp_path, tables)
    reference = ReferenceService({**tables, "api_calls": tables["session_calls"]})
    replay = replay_calls(
        read_contact_book(spark, data_dir), read_table(spark, data_dir, "session_calls")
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
    users = [
        {**row, "token": NEW_TOKEN} if len(row["token"] or "") == 64 else row
        for row in collect_records(replay.users)
    ]
    assert {row["id"]: row for row in users} == reference.users


def test_authorisation_resolves_users_without_broadcast_join(spark, tmp_path):
    calls = [
        make_api_call(
            1, "login", body={"id": "ann", "password": "p0"}, issued_token="t-new"
        ),
        make_api_call(2, "logout", "new"),
        make_api_call(3, "get_user", "new"),
    ]
    output_dir = str(tmp_path / "calls")
    with broadcast_joins(spark) as joins:
        build_history_and_authorise(spark, [user("ann")], calls)[1].write.parquet(
            output_dir
        )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("call_id", "user_id"),
        [(1, None), (2, "ann"), (3, None)],
    )
    assert joins == []


def test_chained_password_changes_resolve_in_one_pass(spark, monkeypatch):
    calls = []
    passes = []
    original_holdings = accounts._holdings
    for n in range(1000):
        calls += [
            make_api_call(
                3 * n,
                "login",
                body={"id": "ann", "password": f"p{n}"},
                issued_token=f"t-{n}",
            ),
            make_api_call(
                3 * n + 1, "patch_user", str(n), body={"password": f"p{n + 1}"}
            ),
            make_api_call(3 * n + 2, "logout", str(n)),
        ]
    monkeypatch.setattr(
        accounts,
        "_holdings",
        lambda *args: passes.append(1) or original_holdings(*args),
    )
    history, _ = build_history_and_authorise(spark, [user("ann")], calls)
    assert_rows_equal(
        history.final_users().select("id", "name", "password", "token"),
        [("ann", "Ann", "p1000", "")],
    )
    assert len(passes) == 1


def test_failed_login_invalidates_dependent_calls(spark):
    calls = [
        make_api_call(
            1, "login", body={"id": "ann", "password": "guessed"}, issued_token="t-1"
        ),
        make_api_call(2, "patch_user", "1", body={"password": "stolen"}),
        make_api_call(
            3, "login", body={"id": "ann", "password": "stolen"}, issued_token="t-2"
        ),
        make_api_call(4, "delete_user", "2"),
        make_api_call(5, "get_user", "ann"),
    ]
    history, authorised_df = build_history_and_authorise(spark, [user("ann")], calls)
    assert_rows_equal(
        authorised_df.filter("user_id IS NOT NULL").select("call_id"), [(5,)]
    )
    assert_rows_equal(
        history.final_users().select("password", "token"), [("p0", "t-ann")]
    )


def test_shared_token_does_not_cause_join_explosion(spark):
    users = [user(f"u{n:04d}", "t-all") for n in range(2000)]
    calls = [
        make_api_call(n, "logout" if n == 700 else "get_user", "all")
        for n in range(2000)
    ]
    history, authorised_df = build_history_and_authorise(spark, users, calls)
    assert_rows_equal(
        authorised_df.groupBy("user_id").count(), [("u0000", 701), ("u0001", 1299)]
    )
    assert history.holdings.count() < 128


def test_dyadic_intervals_are_aligned_and_cover_range_exactly(spark):
    ranges = list(
        combinations([-(2**63), -(2**63) + 1, -9, -1, 0, 1, 6, 64, 1001, 2**63 - 1], 2)
    )
    split_df = create_df(spark, ranges, "low BIGINT, high BIGINT").withColumn(
        "pieces", split_into_dyadic_intervals("low", "high")
    )
    for row in collect_records(split_df):
        intervals = sorted(
            (interval["low"], interval["high"]) for interval in row["pieces"]
        )
        assert intervals == list(
            pairwise([row["low"], *(low for low, _ in intervals[1:]), row["high"]])
        )
        assert all(
            (high - low).bit_count() == 1 and low % (high - low) == 0
            for low, high in intervals
        )
