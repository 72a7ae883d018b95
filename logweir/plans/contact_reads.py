"""Queries that validate and serve contact book API calls against the current table snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.contacts import auth, cascade, duplicates, reads, validation
from logweir.operators.contacts.model import CONTACT
from logweir.operators.contacts.search import ContactSearch, valid_searches
from logweir.plans.outputs import resolve_output_folder
from logweir.sources.tables import read_contact_book, read_table

UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
EMAIL_PATTERN = r"[^@ ]+@[^@ ]+\.[^@ ]+"
CALLS_WITH_USER_SQL = """
    calls AS (
        SELECT *, (SELECT min(id) FROM app_users u WHERE u.token = c.token AND length(u.token) BETWEEN 1 AND 100)
            AS user_id
        FROM (SELECT DISTINCT * FROM api_calls) c)"""

RESOLVE_TOKENS_SQL = f"""
    WITH {CALLS_WITH_USER_SQL}
    SELECT call_id, operation,
        if(operation IN ('register_user', 'login'), 'guest', if(id IS NULL, 'unauthorized', 'ok')) AS status,
        id AS user_id, name AS user_name
    FROM calls LEFT JOIN app_users ON id = calls.user_id AND operation NOT IN ('register_user', 'login')"""


def resolve_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each API call's token to a user and flag unauthorized calls."""
    return auth.resolve_tokens(
        read_table(spark, sf_dir, "api_calls"), read_table(spark, sf_dir, "app_users")
    )


VALIDATE_API_CALLS_SQL = f"""
    WITH texts AS (
        SELECT call_id, unnest(
            CASE WHEN operation = 'register_user' THEN [('id', body.id, true, 100),
                    ('password', body.password, true, 100), ('name', body.name, true, 100)]
                WHEN operation = 'patch_user' THEN [('password', body.password, false, 100),
                    ('name', body.name, false, 100)]
                WHEN operation IN ('create_contact', 'update_contact') THEN [('first_name', body.first_name, true, 100),
                    ('last_name', body.last_name, false, 100), ('phone', body.phone, false, 20),
                    ('email', body.email, false, 200)]
                WHEN operation IN ('create_address', 'update_address') THEN [('street', body.street, false, 255),
                    ('city', body.city, false, 255), ('province', body.province, false, 255),
                    ('postal_code', body.postal_code, false, 10), ('country', body.country, false, 100)]
                WHEN operation = 'search_contacts' THEN [('name', filters.name, false, 100),
                    ('email', filters.email, false, 200), ('phone', filters.phone, false, 20)] END) AS f, operation
        FROM api_calls
        UNION ALL SELECT call_id, ('contact_id', contact_id, true, 100), operation FROM api_calls
        WHERE operation IN ('get_contact', 'update_contact', 'delete_contact', 'create_address', 'update_address')
        UNION ALL SELECT call_id, ('address_id', address_id, true, 100), operation FROM api_calls
        WHERE operation = 'update_address'),
    checked(call_id, field, rule) AS (
        SELECT call_id, f[1], CASE
            WHEN f[3] AND coalesce(f[2], '') = '' THEN 'required'
            WHEN length(f[2]) > f[4] THEN 'max'
            WHEN f[1] = 'email' AND operation != 'search_contacts'
                AND NOT regexp_full_match(coalesce(f[2], ''), '{EMAIL_PATTERN}') THEN 'email'
            WHEN f[1] IN ('contact_id', 'address_id') AND NOT regexp_full_match(f[2], '{UUID_PATTERN}') THEN 'uuid' END
        FROM texts
        UNION ALL SELECT call_id, 'page', 'min' FROM api_calls WHERE operation = 'search_contacts' AND filters.page < 0
        UNION ALL SELECT call_id, 'size', if(filters.size < 0, 'min', 'max') FROM api_calls
        WHERE operation = 'search_contacts' AND filters.size NOT BETWEEN 0 AND 100)
    SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL"""


def validate_api_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return field-level validation errors for user, contact, address and search requests."""
    return validation.find_violations(read_table(spark, sf_dir, "api_calls"))


LOOKUP_CONTACTS_SQL = f"""
    WITH {CALLS_WITH_USER_SQL},
    fetches AS (
        SELECT *, coalesce(regexp_full_match(contact_id, '{UUID_PATTERN}'), false) AS sound
        FROM calls WHERE operation = 'get_contact')
    SELECT call_id, contact_id,
        CASE WHEN f.user_id IS NULL THEN 401 WHEN NOT sound THEN 400 WHEN id IS NULL THEN 404 ELSE 200 END AS status,
        first_name, last_name, email, phone, created_at, updated_at
    FROM fetches f LEFT JOIN contacts c ON sound AND id = contact_id AND c.user_id = f.user_id"""


def lookup_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up contacts in bulk by ID and owner, with an HTTP status for each call."""
    return reads.lookup_contacts(
        read_contact_book(spark, sf_dir), read_table(spark, sf_dir, "api_calls")
    )


OWNED_ADDRESSES_SQL = f"""
    WITH {CALLS_WITH_USER_SQL}
    SELECT call_id, a.id AS address_id, street, city, province, postal_code, country
    FROM calls JOIN contacts c ON c.id = calls.contact_id AND c.user_id = calls.user_id
    JOIN addresses a ON a.contact_id = c.id
    WHERE operation = 'list_addresses' OR (operation = 'get_address' AND a.id = calls.address_id)"""


def owned_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results of address list and get calls, restricted to contacts that the caller owns."""
    return reads.owned_addresses(
        read_contact_book(spark, sf_dir), read_table(spark, sf_dir, "api_calls")
    )


ORPHAN_ADDRESS_CALLS_SQL = f"""
    WITH {CALLS_WITH_USER_SQL}
    SELECT call_id, operation, contact_id, calls.user_id, if(id IS NULL, 'missing', 'not_owned') AS problem
    FROM calls LEFT JOIN contacts c ON id = contact_id
    WHERE operation IN ('create_address', 'update_address', 'delete_address')
        AND calls.user_id IS NOT NULL AND c.user_id IS DISTINCT FROM calls.user_id"""


def orphan_address_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pending address changes whose parent contact is missing or belongs to another user."""
    return reads.orphan_address_calls(
        read_contact_book(spark, sf_dir), read_table(spark, sf_dir, "api_calls")
    )


AUDIT_ORPHAN_ROWS_SQL = """
    SELECT 'contact' AS entity, count(*) AS rows_checked, count(*) - count(u.id) AS orphans,
        count(DISTINCT user_id) FILTER (u.id IS NULL) AS missing_parents
    FROM contacts LEFT JOIN app_users u ON u.id = user_id
    UNION ALL
    SELECT 'address', count(*), count(*) - count(c.id), count(DISTINCT contact_id) FILTER (c.id IS NULL)
    FROM addresses LEFT JOIN contacts c ON c.id = contact_id"""


def audit_orphan_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count contacts with no user and addresses with no contact, since Parquet has no foreign keys."""
    return cascade.count_orphans(read_contact_book(spark, sf_dir))


_MATCHES = f"""
    {CALLS_WITH_USER_SQL},
    searches AS (
        SELECT call_id, user_id, coalesce(filters.name, '') AS n, coalesce(filters.email, '') AS e,
            coalesce(filters.phone, '') AS p, coalesce(nullif(filters.page, 0), 1) AS page,
            coalesce(nullif(filters.size, 0), 10) AS size
        FROM calls
        WHERE operation = 'search_contacts' AND user_id IS NOT NULL AND page >= 1 AND size BETWEEN 1 AND 100
            AND length(n) <= 100 AND length(e) <= 200 AND length(p) <= 20),
    matches AS (
        SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY id) AS match_no
        FROM searches JOIN contacts USING (user_id)
        WHERE (n = '' OR first_name LIKE '%' || n || '%' OR last_name LIKE '%' || n || '%')
            AND (e = '' OR email LIKE '%' || e || '%') AND (p = '' OR phone LIKE '%' || p || '%'))"""

SEARCH_CONTACTS_SQL = f"""
    WITH {_MATCHES}
    SELECT call_id, match_no, id AS contact_id, first_name, last_name, email, phone
    FROM matches WHERE (match_no - 1) // size + 1 = page"""


def search_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested page of the caller's matching contacts for each search."""
    pages = _build_contact_search(spark, sf_dir, shown=["id"]).pages()
    return pages.selectExpr("call_id", "match_no", "id AS contact_id", *CONTACT.fields)


SEARCH_PAGE_TOTALS_SQL = f"""
    WITH {_MATCHES}
    SELECT call_id, s.page, s.size, count(match_no) AS total_item, ceil(total_item / s.size)::BIGINT AS total_page
    FROM searches s LEFT JOIN matches USING (call_id) GROUP BY call_id, s.page, s.size"""


def search_page_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total match count and page count for each contact search."""
    return _build_contact_search(spark, sf_dir, shown=[]).totals()


def _build_contact_search(
    spark: SparkSession, sf_dir: str, shown: list[str]
) -> ContactSearch:
    book = read_contact_book(spark, sf_dir)
    calls = auth.user_calls(
        read_table(spark, sf_dir, "api_calls"), book.users, "search_contacts"
    )
    return ContactSearch(valid_searches(calls), book.contacts, shown=shown)


EXPORT_CONTACT_DOCUMENTS_SQL = """
    SELECT id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
        coalesce(email, '') AS email, coalesce(phone, '') AS phone, created_at, updated_at,
        (SELECT coalesce(list({
            'id': a.id, 'street': coalesce(street, ''), 'city': coalesce(city, ''), 'province': coalesce(province, ''),
            'postal_code': coalesce(postal_code, ''), 'country': coalesce(country, ''),
            'created_at': a.created_at, 'updated_at': a.updated_at} ORDER BY a.id), [])
        FROM addresses a WHERE a.contact_id = c.id) AS addresses
    FROM contacts c"""


def export_contact_documents(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per contact, with nested addresses and public fields only."""
    book = read_contact_book(spark, sf_dir)
    return _export_json(reads.contact_documents(book.contacts, book.addresses), output)


def export_contact_document_parts(
    spark: SparkSession, sf_dir: str, output: str | None = None, part_size: int = 10_000
) -> DataFrame:
    """Write contacts as JSON documents of bounded size, splitting large address lists into multiple parts."""
    book = read_contact_book(spark, sf_dir)
    return _export_json(
        reads.contact_document_parts(book.contacts, book.addresses, part_size), output
    )


def _export_json(documents: DataFrame, output: str | None) -> DataFrame:
    spark = documents.sparkSession
    path = f"{resolve_output_folder(spark, output)}/documents"
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


DUPLICATE_CONTACT_GROUPS_SQL = """
    WITH RECURSIVE keyed AS (
        SELECT id, user_id,
            'email ' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM contacts WHERE email != ''
        UNION ALL SELECT id, user_id, 'phone ' || phone FROM contacts WHERE phone != ''),
    spokes AS (SELECT id, min(id) OVER (PARTITION BY user_id, key) AS hub FROM keyed),
    links(here, there) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
    reached(id, origin) AS (
        SELECT id, id FROM contacts
        UNION SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there),
    grouped AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
    SELECT id, user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM contacts JOIN grouped USING (id)"""


def duplicate_contact_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each user's duplicate contacts, matched directly or transitively by email or phone."""
    return duplicates.duplicate_contact_groups(read_table(spark, sf_dir, "contacts"))
