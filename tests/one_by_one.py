"""Sequential reference implementation of the contact book API, used as the test oracle for the set-based replay."""

from __future__ import annotations

import json
import re
from collections import defaultdict

from tests.support import collect_records

NEW_TOKEN = object()

_CONTACT_MAX_LENGTHS = {"first_name": 100, "last_name": 100, "email": 200, "phone": 20}
_ADDRESS_MAX_LENGTHS = {
    "street": 255,
    "city": 255,
    "province": 255,
    "postal_code": 10,
    "country": 100,
}


class ApiError(Exception):
    """Raised to abort a call. The argument is the HTTP status code."""


def _require(condition, status: int) -> None:
    if not condition:
        raise ApiError(status)


def _is_uuid(text: str | None) -> bool:
    return bool(re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text or ""))


def _is_within_length_limits(body: dict, limits: dict[str, int]) -> bool:
    return all(len(body[field]) <= limit for field, limit in limits.items())


def _is_valid_contact(body: dict) -> bool:
    return (
        _is_within_length_limits(body, _CONTACT_MAX_LENGTHS)
        and body["first_name"]
        and re.fullmatch(r"[^@ ]+@[^@ ]+\.[^@ ]+", body["email"])
    )


def _to_response(row: dict, fields) -> dict:
    text_fields = {field: row[field] or "" for field in fields}
    return {
        "id": row["id"],
        **text_fields,
        "created_at": row["created_at"],
        "updated_at": row["updated_at"],
    }


def _matches_search_term(term: str, *texts: str | None) -> bool:
    pattern = "".join(
        {"%": ".*", "_": "."}.get(character, re.escape(character)) for character in term
    )
    return not term or any(
        text is not None and re.search(pattern, text, re.DOTALL) for text in texts
    )


class ReferenceService:
    """In-memory service that stores the three tables by id, and ``responses`` and list ``items`` by call id."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.users, self.contacts, self.addresses = (
            {row["id"]: dict(row) for row in tables[name]}
            for name in ("app_users", "contacts", "addresses")
        )
        self.serve_all(tables["api_calls"])

    def serve_all(self, calls: list[dict]) -> None:
        """Deduplicate the calls and process them in ``call_id`` order, replacing any previous responses."""
        self.responses, self.items = {}, {}
        for call_id, call in sorted({call["call_id"]: call for call in calls}.items()):
            self.responses[call_id] = self.serve(defaultdict(lambda: None, call))

    def serve(self, call: dict) -> tuple:
        """Process one call and return its user id, status code, response data and total item count."""
        is_public_operation = call["operation"] in ("register_user", "login")
        matching_user_ids = [
            user_id
            for user_id, row in self.users.items()
            if row["token"] == call["token"]
        ]
        call["user"] = (
            min(matching_user_ids)
            if matching_user_ids
            and not is_public_operation
            and 0 < len(call["token"] or "") <= 100
            else None
        )
        body = defaultdict(
            str,
            {field: value for field, value in (call["body"] or {}).items() if value},
        )
        try:
            _require(is_public_operation or call["user"], 401)
            _require(hasattr(self, call["operation"]), 404)
            result = getattr(self, call["operation"])(call, body)
        except ApiError as error:
            return call["user"], error.args[0], None, None
        return (
            (call["user"], 200, None, result)
            if isinstance(result, int)
            else (call["user"], 200, result, None)
        )

    def register_user(self, call, body):
        _require(
            all(0 < len(body[field]) <= 100 for field in ("id", "password", "name")),
            400,
        )
        _require(body["id"] not in self.users, 409)
        self.users[body["id"]] = {
            "id": body["id"],
            "token": None,
            "created_at": call["called_at"],
        }
        return _to_response(
            self._write(self.users[body["id"]], call, body, ["name", "password"]),
            ["name"],
        )

    def login(self, call, body):
        _require(all(0 < len(body[field]) <= 100 for field in ("id", "password")), 400)
        row = self.users.get(body["id"])
        _require(row and row["password"] == body["password"], 401)
        row["token"] = (
            NEW_TOKEN if call["issued_token"] is None else call["issued_token"]
        )

    def logout(self, call, _):
        self.users[call["user"]]["token"] = ""

    def get_user(self, call, _):
        return _to_response(self.users[call["user"]], ["name"])

    def patch_user(self, call, body):
        _require(_is_within_length_limits(body, {"name": 100, "password": 100}), 400)
        fields_to_update = [field for field in ("name", "password") if body[field]]
        return _to_response(
            self._write(self.users[call["user"]], call, body, fields_to_update),
            ["name"],
        )

    def delete_user(self, call, _):
        del self.users[call["user"]]
        for row in [
            row for row in self.contacts.values() if row["user_id"] == call["user"]
        ]:
            self._drop_contact(row["id"])

    def search_contacts(self, call, _):
        filters = defaultdict(
            str,
            {field: value for field, value in (call["filters"] or {}).items() if value},
        )
        page = filters["page"] or 1
        page_size = filters["size"] or 10
        _require(
            _is_within_length_limits(filters, {"name": 100, "email": 200, "phone": 20})
            and page > 0
            and 0 < page_size <= 100,
            400,
        )
        matches = [
            _to_response(row, _CONTACT_MAX_LENGTHS)
            for _, row in sorted(self.contacts.items())
            if row["user_id"] == call["user"]
            and _matches_search_term(
                filters["name"], row["first_name"], row["last_name"]
            )
            and _matches_search_term(filters["email"], row["email"])
            and _matches_search_term(filters["phone"], row["phone"])
        ]
        self.items[call["call_id"]] = matches[(page - 1) * page_size : page * page_size]
        return len(matches)

    def get_contact(self, call, _):
        _require(_is_uuid(call["contact_id"]), 400)
        return _to_response(self._own_contact(call), _CONTACT_MAX_LENGTHS)

    def create_contact(self, call, body):
        contact_id = call["contact_id"]
        _require(_is_uuid(contact_id) and _is_valid_contact(body), 400)
        _require(contact_id not in self.contacts, 409)
        self.contacts[contact_id] = {
            "id": contact_id,
            "user_id": call["user"],
            "created_at": call["called_at"],
        }
        return self.update_contact(call, body)

    def update_contact(self, call, body):
        row = self._own_contact(call)
        _require(_is_uuid(row["id"]) and _is_valid_contact(body), 400)
        return _to_response(
            self._write(row, call, body, _CONTACT_MAX_LENGTHS), _CONTACT_MAX_LENGTHS
        )

    def delete_contact(self, call, body):
        self._drop_contact(self.get_contact(call, body)["id"])

    def list_addresses(self, call, _):
        contact_id = self._own_contact(call)["id"]
        rows = [
            row
            for _, row in sorted(self.addresses.items())
            if row["contact_id"] == contact_id
        ]
        self.items[call["call_id"]] = [
            _to_response(row, _ADDRESS_MAX_LENGTHS) for row in rows
        ]
        return len(rows)

    def get_address(self, call, _):
        return _to_response(self._own_address(call), _ADDRESS_MAX_LENGTHS)

    def create_address(self, call, body):
        address_id = call["address_id"]
        _require(
            _is_uuid(call["contact_id"])
            and _is_uuid(address_id)
            and _is_within_length_limits(body, _ADDRESS_MAX_LENGTHS),
            400,
        )
        contact_id = self._own_contact(call)["id"]
        _require(address_id not in self.addresses, 409)
        self.addresses[address_id] = {
            "id": address_id,
            "contact_id": contact_id,
            "created_at": call["called_at"],
        }
        return self.update_address(call, body)

    def update_address(self, call, body):
        _require(
            _is_uuid(call["contact_id"])
            and _is_uuid(call["address_id"])
            and _is_within_length_limits(body, _ADDRESS_MAX_LENGTHS),
            400,
        )
        return _to_response(
            self._write(self._own_address(call), call, body, _ADDRESS_MAX_LENGTHS),
            _ADDRESS_MAX_LENGTHS,
        )

    def delete_address(self, call, _):
        _require(_is_uuid(call["contact_id"]) and _is_uuid(call["address_id"]), 400)
        del self.addresses[self._own_address(call)["id"]]

    def _own_contact(self, call) -> dict:
        row = self.contacts.get(call["contact_id"])
        _require(row and row["user_id"] == call["user"], 404)
        return row

    def _own_address(self, call) -> dict:
        contact = self._own_contact(call)
        row = self.addresses.get(call["address_id"])
        _require(row and row["contact_id"] == contact["id"], 404)
        return row

    def _drop_contact(self, contact_id: str) -> None:
        del self.contacts[contact_id]
        self.addresses = {
            address_id: row
            for address_id, row in self.addresses.items()
            if row["contact_id"] != contact_id
        }

    @staticmethod
    def _write(row: dict, call: dict, body: dict, fields) -> dict:
        row.update(
            {field: body[field] for field in fields}, updated_at=call["called_at"]
        )
        return row


def responses_by_call(responses_df) -> dict[int, tuple]:
    """Convert the replay's response table to the format of :attr:`ReferenceService.responses`."""
    rows = collect_records(responses_df)
    assert len(rows) == len({row["call_id"] for row in rows})
    return {
        row["call_id"]: (
            row["user_id"],
            row["status"],
            row["data"] and json.loads(row["data"]),
            row["total_item"],
        )
        for row in rows
    }
