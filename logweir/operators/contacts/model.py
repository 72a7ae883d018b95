"""Contact book data model: users own contacts, and contacts have addresses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class ContactBook(NamedTuple):
    """A point-in-time snapshot of the users, contacts and addresses tables."""

    users: DataFrame
    contacts: DataFrame
    addresses: DataFrame


@dataclass(frozen=True)
class Entity:
    """An entity type, with the text ``fields`` that callers can read and edit and its ``parent`` foreign key column."""

    name: str
    fields: tuple[str, ...]
    parent: str | None = None

    @property
    def key(self) -> str:
        """The foreign key column that calls and child rows use to reference this entity."""
        return f"{self.name}_id"

    @property
    def changes(self) -> tuple[str, ...]:
        """The names of this entity's create, update and delete operations."""
        return tuple(
            f"{action}_{self.name}" for action in ("create", "update", "delete")
        )

    def public_fields(self) -> Column:
        """Return a struct of the public fields (no password, token or parent key), with null text replaced by ''."""
        text_fields_sql = ", ".join(
            f"coalesce({field}, '') AS {field}" for field in self.fields
        )
        return expr(f"struct(id, {text_fields_sql}, created_at, updated_at)")


USER = Entity("user", ("name",))
CONTACT = Entity(
    "contact", ("first_name", "last_name", "email", "phone"), parent=USER.key
)
ADDRESS = Entity(
    "address",
    ("street", "city", "province", "postal_code", "country"),
    parent=CONTACT.key,
)
