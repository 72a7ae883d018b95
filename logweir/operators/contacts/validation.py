"""The service's field validation rules, applied to a DataFrame of API calls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from logweir.functions.text import full_match_pattern

MAX_PAGE_SIZE = 100

# Regex patterns for the supported text field formats.
FORMATS = {
    "email": r"[^@ ]+@[^@ ]+\.[^@ ]+",
    "uuid": r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
}


@dataclass(frozen=True)
class TextRule:
    """Validation rule for a text field. Null is treated as empty; length is in code points, without trimming."""

    path: str
    max_length: int
    required: bool = False
    format: str | None = None

    def broken_rule_sql(self) -> str:
        """Build a SQL expression that returns the name of the first violated rule, or null."""
        value = f"coalesce({self.path}, '')"
        checks = [f"WHEN {value} = '' THEN 'required'"] if self.required else []
        checks.append(f"WHEN length({value}) > {self.max_length} THEN 'max'")
        if self.format:
            checks.append(
                f"WHEN {value} NOT RLIKE r'{full_match_pattern(FORMATS[self.format])}' THEN '{self.format}'"
            )
        return f"CASE {' '.join(checks)} END"


@dataclass(frozen=True)
class NonNegativeRule:
    """Validation rule for a non-negative number. Null and zero are valid and select the default."""

    path: str
    maximum: int | None = None

    def broken_rule_sql(self) -> str:
        """Build a SQL expression that returns the name of the first violated rule, or null."""
        max_check = (
            ""
            if self.maximum is None
            else f"WHEN {self.path} > {self.maximum} THEN 'max'"
        )
        return f"CASE WHEN {self.path} < 0 THEN 'min' {max_check} END"


Rules = Mapping[str, Sequence[TextRule | NonNegativeRule]]

_CREDENTIAL_RULES = (
    TextRule("body.id", 100, required=True),
    TextRule("body.password", 100, required=True),
)
_CONTACT_ID_RULE = TextRule("contact_id", 100, required=True, format="uuid")
_ADDRESS_ID_RULE = TextRule("address_id", 100, required=True, format="uuid")
_CONTACT_BODY_RULES = (
    TextRule("body.first_name", 100, required=True),
    TextRule("body.last_name", 100),
    TextRule("body.email", 200, format="email"),
    TextRule("body.phone", 20),
)
_ADDRESS_BODY_RULES = (
    TextRule("body.street", 255),
    TextRule("body.city", 255),
    TextRule("body.province", 255),
    TextRule("body.postal_code", 10),
    TextRule("body.country", 100),
)

# Rules the service enforces for each request type.
REQUEST_VALIDATION_RULES: Rules = {
    "register_user": (*_CREDENTIAL_RULES, TextRule("body.name", 100, required=True)),
    "patch_user": (TextRule("body.password", 100), TextRule("body.name", 100)),
    "search_contacts": (
        TextRule("filters.name", 100),
        TextRule("filters.email", 200),
        TextRule("filters.phone", 20),
        NonNegativeRule("filters.page"),
        NonNegativeRule("filters.size", maximum=MAX_PAGE_SIZE),
    ),
    "get_contact": (_CONTACT_ID_RULE,),
    "create_contact": _CONTACT_BODY_RULES,
    "update_contact": (_CONTACT_ID_RULE, *_CONTACT_BODY_RULES),
    "delete_contact": (_CONTACT_ID_RULE,),
    "create_address": (_CONTACT_ID_RULE, *_ADDRESS_BODY_RULES),
    "update_address": (_CONTACT_ID_RULE, _ADDRESS_ID_RULE, *_ADDRESS_BODY_RULES),
}

# Rules a call must pass to be applied. A logged create also includes the new row's ID, which must be valid.
APPLY_VALIDATION_RULES: Rules = {
    **REQUEST_VALIDATION_RULES,
    "login": _CREDENTIAL_RULES,
    "create_contact": REQUEST_VALIDATION_RULES["update_contact"],
    "create_address": REQUEST_VALIDATION_RULES["update_address"],
    "delete_address": (_CONTACT_ID_RULE, _ADDRESS_ID_RULE),
}


def is_valid(*operations: str) -> Column:
    """Return whether a call can be applied, validating only the given operations (all by default)."""
    cases = [
        f"WHEN '{operation}' THEN coalesce({', '.join(rule.broken_rule_sql() for rule in field_rules)}) IS NULL"
        for operation, field_rules in APPLY_VALIDATION_RULES.items()
        if operation in operations or not operations
    ]
    return expr(f"CASE operation {' '.join(cases)} ELSE true END")


def find_violations(
    calls: DataFrame, rules: Rules = REQUEST_VALIDATION_RULES
) -> DataFrame:
    """Return one row per call and ``field`` that violates a ``rule``. Deduplication shuffles only these rows."""
    operations_by_rule: dict[TextRule | NonNegativeRule, list[str]] = {}
    for operation, field_rules in rules.items():
        for rule in field_rules:
            operations_by_rule.setdefault(rule, []).append(f"'{operation}'")
    checks = ", ".join(
        f"if(operation IN ({', '.join(operations)}), {rule.broken_rule_sql()}, NULL)"
        for rule, operations in operations_by_rule.items()
    )
    field_names = lit([rule.path.rpartition(".")[2] for rule in operations_by_rule])
    return (
        calls.selectExpr("call_id", f"posexplode(array({checks})) AS (place, rule)")
        .filter("rule IS NOT NULL")
        .select("call_id", field_names[col("place")].alias("field"), "rule")
        .distinct()
    )
