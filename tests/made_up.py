"""Factories for test rows. All names, addresses, passwords and tokens here are synthetic."""

from __future__ import annotations

import random

from tests.support import timestamp_at

SAMPLE_LOG_LINE = '192.0.2.7 - - [18/Jun/2025:19:16:30 +0000] time:0.125 s "GET /api/contacts?page=2 HTTP/1.1" 200 512 "-" "agent/1"'


def log(seconds: float = 0, delay: float = 1, **fields) -> dict:
    """Build a log table row, logged ``seconds`` after the base timestamp and ingested ``delay`` seconds later."""
    return {
        "log_time": timestamp_at(seconds),
        "ip": "192.0.2.7",
        "http_method": "GET",
        "response_time": 0.125,
        "url": "/api/contacts",
        "param": "-",
        "protocol": "HTTP/1.1",
        "response_code": 200,
        "response_byte": 512,
        "user_agent": "agent/1",
        "ingestion_time": timestamp_at(seconds + delay),
        **fields,
    }


def make_messages(lines, start_offset: int = 0) -> list[dict]:
    """Build one topic message per line, distributed round-robin across three partitions."""
    return [
        {
            "topic_partition": offset % 3,
            "topic_offset": offset,
            "arrived_at": timestamp_at(offset * 300),
            "line": line,
        }
        for offset, line in enumerate(lines, start_offset)
    ]


def make_metric_samples(metric: str, points, **labels) -> list[dict]:
    """Build the samples of one time series from ``(seconds, value)`` pairs."""
    label_pairs = list(labels.items())
    return [
        {
            "metric": metric,
            "labels": label_pairs,
            "ts": timestamp_at(seconds),
            "sample_value": value,
        }
        for seconds, value in points
    ]


def make_run_lines(run: str, path: str, lines) -> list[tuple]:
    """Build the ``run_lines`` rows for one file."""
    return [
        (run, path, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_uuid(number: int) -> str:
    """Return a well-formed UUID that sorts by ``number``."""
    return f"{number:08x}-0000-4000-a000-000000000000"


def user(name: str, token: str | None = None) -> dict:
    """Build a user row whose token defaults to ``t-<name>``."""
    token = f"t-{name}" if token is None else token
    return {
        "id": name,
        "password": "p0",
        "name": name.title(),
        "token": token,
        "created_at": 1,
        "updated_at": 2,
    }


def make_contact(number: int, owner: str, **fields) -> dict:
    """Build a contact row whose text fields default to null."""
    defaults = dict.fromkeys(("first_name", "last_name", "email", "phone"))
    return {
        "id": make_uuid(number),
        **defaults,
        "user_id": owner,
        "created_at": 3,
        "updated_at": 4,
        **fields,
    }


def make_address(number: int, contact_number: int, **fields) -> dict:
    """Build an address row whose text fields default to null."""
    defaults = dict.fromkeys(("street", "city", "province", "postal_code", "country"))
    return {
        "id": make_uuid(number),
        "contact_id": make_uuid(contact_number),
        **defaults,
        "created_at": 5,
        "updated_at": 6,
        **fields,
    }


def make_api_call(
    call_id: int, operation: str, caller: str | None = None, **fields
) -> dict:
    """Build an API call row that uses the default token of ``caller``."""
    token = caller and f"t-{caller}"
    return {
        "call_id": call_id,
        "called_at": 1000 + call_id % 977,
        "operation": operation,
        "token": token,
        **fields,
    }


_NAMES = [
    "Ann",
    "anna",
    "Hannah",
    "50%",
    "a_b",
    "back\\slash",
    "Zoë",
    "😀x",
    "two\nlines",
    "(a.b)",
    " ",
    "",
    None,
]
_EMAILS = [
    "ann@mail.example",
    "ANN@mail.example",
    "bo@post.example",
    "É@x.example",
    "é@x.example",
    "no-at",
    "",
    None,
]
_SEARCH_TERMS = [
    "nna",
    "Ann",
    "a%a",
    "_",
    "%",
    "___%_",
    "\\",
    "k\\sl",
    "ë",
    "_x",
    "o_l",
    "(a.%)",
    "nna%h",
    "zzz",
    "x" * 101,
]
_OPERATION_WEIGHTS = {
    "create_contact": 14,
    "update_contact": 14,
    "delete_contact": 8,
    "get_contact": 8,
    "search_contacts": 16,
    "create_address": 24,
    "update_address": 24,
    "delete_address": 16,
    "get_address": 16,
    "list_addresses": 10,
    "patch_user": 4,
    "get_user": 2,
    "register_user": 2,
    "login": 1,
    "rename_planet": 0.2,
}
_SESSION_END_OPERATIONS = ["logout", "delete_user"]


def generate_high_contention_workload(
    seed: int, calls: int = 1500
) -> dict[str, list[dict]]:
    """Generate a small contact book and an API call log in which a few users contend for the same few ids."""
    rng = random.Random(seed)
    choice = rng.choice
    active_users = ["ann", "bo", "Bo"]
    churning_users = ["cy", "di", "ed", "flo"]
    users = [
        *map(user, active_users + churning_users),
        user("out", ""),
        user("zed", "t-cy"),
        user("long", "t" * 101),
    ]
    contacts = [
        make_contact(
            n,
            choice(active_users + churning_users),
            first_name=choice(_NAMES),
            email=choice(_EMAILS),
            phone=choice(["1", "2", ""]),
        )
        for n in range(3, 60)
    ]
    contacts.append(make_contact(0, "ann", id="not-a-uuid", first_name="Odd"))
    addresses = [
        make_address(n, rng.randrange(3, 64), city=choice(_NAMES)) for n in range(2, 70)
    ]

    def make_random_call(index: int) -> dict:
        operation = rng.choices(
            list(_OPERATION_WEIGHTS), list(_OPERATION_WEIGHTS.values())
        )[0]
        caller = choice(active_users * 6 + churning_users + ["nobody", None])
        if caller in churning_users and index > calls // 3 and rng.random() < 0.1:
            operation = choice(["logout", "delete_user", "delete_user"])
        body = {
            "id": choice([*churning_users, "zed", "out", "new", "New", ""]),
            "password": choice(["p0", "p1", "p2", "p3", "", None, "p" * 101]),
            "name": choice(_NAMES),
            "first_name": choice(_NAMES),
            "last_name": choice(_NAMES),
            "email": choice(_EMAILS[:5] * 3 + _EMAILS),
            "phone": choice(["1", "22", "", None] * 4 + ["9" * 21]),
            "city": choice(_NAMES),
            "postal_code": choice(["😀" * 10, None] * 5 + ["1" * 11]),
        }
        filters = {
            "name": choice(_SEARCH_TERMS + [None, ""] * 4),
            "email": choice(["mail", "@%.ex", "post"] + [None] * 9),
            "phone": choice(["2"] + [None] * 9),
            "page": choice([None, 0, 1, 1, 2, 2, 3, -1, 2**31 - 1]),
            "size": choice([None, 0, 1, 2, 2, 3, 100, 101, -1]),
        }
        return make_api_call(
            index * 37 - 500,
            operation,
            caller,
            contact_id=choice(
                [make_uuid(n) for n in range(5)] * 6
                + [make_uuid(rng.randrange(60)), None, "", "not-a-uuid"]
            ),
            address_id=choice(
                [make_uuid(n) for n in range(4)] * 6
                + [make_uuid(rng.randrange(70)), None, make_uuid(10).upper()]
            ),
            body=body if rng.random() < 0.97 else None,
            filters=filters if rng.random() < 0.97 else None,
        )

    api_calls = [make_random_call(index) for index in range(calls)]
    api_calls += [
        {**make_api_call(10**12 + n, "get_user"), "token": token}
        for n, token in enumerate(["", "t" * 101])
    ]
    api_calls += rng.sample(api_calls, calls // 20)
    rng.shuffle(api_calls)
    tables = {
        "app_users": users,
        "contacts": contacts,
        "addresses": addresses,
        "api_calls": api_calls,
    }
    return {
        **tables,
        "session_calls": _assign_calls_to_sessions(
            map(make_random_call, range(calls, calls + 600)),
            active_users + churning_users,
            rng,
        ),
    }


def _assign_calls_to_sessions(
    calls, user_ids: list[str], rng: random.Random
) -> list[dict]:
    """Assign calls to random users, mixing in login, logout and account operations, some with invalid credentials."""
    tokens = {user_id: [f"t-{user_id}"] for user_id in user_ids}
    passwords = dict.fromkeys(user_ids, "p0")
    session_calls = []
    for row in calls:
        user_id = rng.choice(user_ids)
        operation = rng.choice(
            [row["operation"]] * 30
            + ["login"] * 6
            + ["register_user"] * 3
            + _SESSION_END_OPERATIONS
        )
        token = rng.choice(tokens[user_id][-1:] * 15 + tokens[user_id][-2:])
        row = {**row, "operation": operation, "token": token}
        if operation == "patch_user":
            passwords[user_id] = rng.choice(["p0", "p1"])
        if operation in ("login", "register_user", "patch_user"):
            row["body"] = {
                "id": user_id,
                "name": "N",
                "password": rng.choice([passwords[user_id]] * 4 + ["p0", "p1"]),
            }
        if operation == "login":
            row["issued_token"] = rng.choice(
                [f"t{row['call_id']}"] * 12 + ["t-shared"] * 3 + ["", None]
            )
            tokens[user_id].append(row["issued_token"])
        session_calls.append(row)
    return session_calls + session_calls[::20]
