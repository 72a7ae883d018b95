"""Queries that apply API calls to the contact book tables.

Queries that share an ``output`` build on each other's tables. Each query is idempotent: it applies a call only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.contact_book import ChangeFunction, apply_calls
from logweir.operators.contacts import cascade, changes, replay, users
from logweir.operators.contacts.model import ADDRESS, CONTACT, USER, ContactBook, Entity
from logweir.plans.contact_reads import CALLS_WITH_USER_SQL, EMAIL_PATTERN, UUID_PATTERN
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.results import Edition
from logweir.sources.tables import read_contact_book, read_table, stream_table
from logweir.streaming.contacts import read_contacts, start_contact_updates
from logweir.workspace import checkpoint

REGISTER_USERS_SQL = """
    SELECT id, name, created_at, updated_at FROM app_users
    UNION ALL
    SELECT body.id, body.name, called_at, called_at FROM api_calls
    WHERE operation = 'register_user' AND body.id NOT IN (SELECT id FROM app_users)
        AND length(body.id) BETWEEN 1 AND 100 AND length(body.password) BETWEEN 1 AND 100
        AND length(body.name) BETWEEN 1 AND 100
    QUALIFY row_number() OVER (PARTITION BY body.id ORDER BY call_id) = 1"""


def register_users(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a batch of registrations into the user table, rejecting invalid records and duplicate IDs."""
    registered = _apply_api_calls(users.register_users, spark, sf_dir, output).read(
        "users"
    )
    return registered.select(USER.public_fields().alias("user")).select("user.*")


PATCH_USERS_SQL = f"""
    WITH {CALLS_WITH_USER_SQL}
    SELECT u.id, coalesce(last(body.name ORDER BY call_id) FILTER (body.name != ''), u.name) AS name,
        coalesce(last(body.password ORDER BY call_id) FILTER (body.password != '') != u.password, false)
            AS password_changed,
        u.created_at, coalesce(last(called_at ORDER BY call_id), u.updated_at) AS updated_at
    FROM app_users u LEFT JOIN calls ON user_id = u.id AND operation = 'patch_user'
        AND length(coalesce(body.name, '')) <= 100 AND length(coalesce(body.password, '')) <= 100
    GROUP BY u.id, u.name, u.password, u.created_at, u.updated_at"""


def patch_users(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply partial updates to users and flag password changes without exposing the passwords."""
    patched = _apply_api_calls(users.patch_users, spark, sf_dir, output).read("users")
    original = read_table(spark, sf_dir, "app_users").selectExpr(
        "id", "password AS old_password"
    )
    return patched.join(original, "id", "left").selectExpr(
        "id",
        "name",
        "password != old_password AS password_changed",
        "created_at",
        "updated_at",
    )


_SOUND_CONTACT = f"""
    length(body.first_name) BETWEEN 1 AND 100 AND length(coalesce(body.last_name, '')) <= 100
    AND length(coalesce(body.phone, '')) <= 20 AND length(body.email) <= 200
    AND regexp_full_match(body.email, '{EMAIL_PATTERN}')"""
_SOUND_ADDRESS = """
    greatest(length(body.street), length(body.city), length(body.province), 0) <= 255
    AND length(coalesce(body.postal_code, '')) <= 10 AND length(coalesce(body.country, '')) <= 100"""


def _merged_sql(entity: Entity, table: str, call_filter: str, body_filter: str) -> str:
    """Build recursive SQL that replays each ID's calls in order, tracking its owner and the last call to write it."""
    create, update, delete = entity.changes
    fields = ", ".join(
        f"coalesce(body.{field}, '') AS {field}" for field in entity.fields
    )
    return f"""
        WITH RECURSIVE {CALLS_WITH_USER_SQL},
        steps AS (
            SELECT *, {entity.key} AS id, row_number() OVER (PARTITION BY {entity.key} ORDER BY call_id) AS n
            FROM calls WHERE operation IN {entity.changes} AND {call_filter} AND (operation = '{delete}' OR {body_filter})),
        states(id, n, holder, created_at, written_by) AS (
            SELECT id, 0::BIGINT, {entity.parent}, created_at, NULL::BIGINT
            FROM (SELECT id FROM steps UNION SELECT id FROM {table}) LEFT JOIN {table} USING (id)
            UNION ALL
            SELECT id, n, if(creates, caller, if(deletes, NULL, holder)), if(creates, called_at, created_at),
                if(creates OR updates, call_id, written_by)
            FROM (
                SELECT s.* REPLACE (c.n AS n), call_id, called_at, c.{entity.parent} AS caller,
                    operation = '{create}' AND holder IS NULL AS creates,
                    operation = '{update}' AND holder = caller AS updates,
                    operation = '{delete}' AND holder = caller AS deletes
                FROM states s JOIN steps c ON c.id = s.id AND c.n = s.n + 1)),
        final AS (FROM states QUALIFY n = max(n) OVER (PARTITION BY id) AND holder IS NOT NULL)
        SELECT t.* FROM {table} t JOIN final USING (id) WHERE written_by IS NULL
        UNION ALL BY NAME
        SELECT final.id, {fields}, holder AS {entity.parent}, created_at, called_at AS updated_at
        FROM final JOIN steps ON call_id = written_by"""


MERGE_CONTACT_CHANGES_SQL = _merged_sql(
    CONTACT,
    "contacts",
    f"user_id IS NOT NULL AND regexp_full_match(contact_id, '{UUID_PATTERN}')",
    _SOUND_CONTACT,
)


def merge_contact_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge an ordered batch of creates, updates and deletes into the contact table."""
    return _apply_api_calls(changes.merge_contact_changes, spark, sf_dir, output).read(
        "contacts"
    )


MERGE_ADDRESS_CHANGES_SQL = _merged_sql(
    ADDRESS,
    "addresses",
    f"""regexp_full_match(contact_id, '{UUID_PATTERN}') AND regexp_full_match(address_id, '{UUID_PATTERN}')
        AND EXISTS (FROM contacts c WHERE c.id = calls.contact_id AND c.user_id = calls.user_id)""",
    _SOUND_ADDRESS,
)


def merge_address_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge an ordered batch of creates, updates and deletes into the address table."""
    return _apply_api_calls(changes.merge_address_changes, spark, sf_dir, output).read(
        "addresses"
    )


CASCADE_DELETES_SQL = f"""
    WITH {CALLS_WITH_USER_SQL},
    reached AS (
        SELECT calls.*, c.id AS owned_id FROM calls JOIN contacts c USING (user_id)
        WHERE operation = 'delete_user' OR (operation IN ('delete_contact', 'delete_address') AND c.id = contact_id))
    SELECT entity, id, min(call_id) AS call_id
    FROM (
        SELECT 'user' AS entity, user_id AS id, call_id FROM calls WHERE operation = 'delete_user' AND id IS NOT NULL
        UNION ALL SELECT 'contact', owned_id, call_id FROM reached WHERE operation != 'delete_address'
        UNION ALL SELECT 'address', a.id, call_id FROM reached JOIN addresses a ON a.contact_id = owned_id
        WHERE operation != 'delete_address' OR a.id = address_id)
    GROUP BY ALL"""


def cascade_deletes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Delete users, contacts and addresses, cascading to child records, and list the deleted records."""
    return _apply_api_calls(cascade.cascade_deletes, spark, sf_dir, output).read(
        "removed"
    )


def replay_api_calls(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the full call log, write the three updated tables and return every call's response."""
    return _apply_api_calls(replay.replay_calls, spark, sf_dir, output).read(
        "responses"
    )


def replay_session_calls(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the next day's sessions, each using the token issued by its own login, and return every response."""
    previous_state = replay.replay_calls(
        read_contact_book(spark, sf_dir), read_table(spark, sf_dir, "api_calls")
    )
    book = ContactBook(
        *(checkpoint(getattr(previous_state, name)) for name in ContactBook._fields)
    )
    session_calls = read_table(spark, sf_dir, "session_calls")
    return apply_calls(
        replay.replay_calls, book, session_calls, resolve_output_folder(spark, output)
    ).read("responses")


STREAM_CONTACT_UPDATES_SQL = f"""
    WITH {CALLS_WITH_USER_SQL},
    updated AS (
        SELECT c.id, body.first_name, coalesce(body.last_name, '') AS last_name, body.email,
            coalesce(body.phone, '') AS phone, user_id, created_at, called_at AS updated_at, call_id AS last_call_id
        FROM calls JOIN contacts c USING (user_id)
        WHERE operation = 'update_contact' AND c.id = contact_id AND regexp_full_match(contact_id, '{UUID_PATTERN}')
            AND {_SOUND_CONTACT}
        QUALIFY call_id = max(call_id) OVER (PARTITION BY c.id))
    FROM updated UNION ALL BY NAME FROM contacts ANTI JOIN updated USING (id)"""


def stream_contact_updates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a stream of update calls to the contact table, handling late, duplicate and out-of-order calls."""
    folder = resolve_output_folder(spark, output)
    calls = stream_table(spark, sf_dir, "api_calls")
    start_contact_updates(
        calls, read_contact_book(spark, sf_dir), folder, f"{folder}/progress"
    ).awaitTermination()
    return read_contacts(spark, folder)


def _apply_api_calls(
    change: ChangeFunction, spark: SparkSession, sf_dir: str, output: str | None
) -> Edition:
    book = read_contact_book(spark, sf_dir)
    calls = read_table(spark, sf_dir, "api_calls")
    return apply_calls(change, book, calls, resolve_output_folder(spark, output))
