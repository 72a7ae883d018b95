"""Detect duplicate contacts within each user's contact book."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, struct, translate, when

from logweir.operators.components import connected_components
from logweir.operators.joins import skew_join
from logweir.workspace import checkpoint


def duplicate_contact_groups(contacts: DataFrame) -> DataFrame:
    """Return each contact's ``group_id`` (the smallest id in its duplicate group) and ``group_size``.

    Two contacts of the same user are linked if they share an email (ignoring ASCII case) or a phone, and
    groups are the connected components of those links. To avoid a pairwise self-join, the graph uses
    distinct emails as nodes, each with an edge to the smallest email that shares a phone with it, so a
    million duplicates of one contact collapse into a single node.
    """
    email = translate("email", string.ascii_uppercase, string.ascii_lowercase)
    keyed_contacts = contacts.select(
        "id",
        "user_id",
        "phone",
        when(
            email != "", struct("user_id", concat(lit("email "), email).alias("key"))
        ).alias("email"),
    )
    min_email_by_phone = (
        keyed_contacts.filter("phone != ''")
        .groupBy("user_id", "phone")
        .agg(F.min("email").alias("lowest_email"))
    )
    fallback_node_sql = (
        "struct(user_id, if(phone != '', 'phone ' || phone, 'id ' || id) AS key)"
    )
    contact_nodes = checkpoint(
        skew_join(
            keyed_contacts, min_email_by_phone, ["user_id", "phone"], "left"
        ).selectExpr(
            "id", "email", f"coalesce(lowest_email, email, {fallback_node_sql}) AS node"
        )
    )
    components = connected_components(
        contact_nodes.filter("email != node"), "email", "node"
    )
    members = skew_join(contact_nodes, components, "node", "left").selectExpr(
        "id", "coalesce(root, node) AS person"
    )
    groups = members.groupBy("person").agg(
        expr("min(id) AS group_id"), expr("count(*) AS group_size")
    )
    return skew_join(members, groups, "person").select(
        "id", "person.user_id", "group_id", "group_size"
    )
