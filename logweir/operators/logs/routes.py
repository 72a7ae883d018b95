"""Route matching and usage metrics for logged contact-book API requests."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from logweir.functions.query_strings import (
    DEFAULT_PAGE,
    DEFAULT_PAGE_SIZE,
    get_int_query_param,
    get_query_param,
)
from logweir.functions.text import full_match_pattern
from logweir.functions.times import HOUR, period_start
from logweir.operators.joins import skew_join
from logweir.operators.percentiles import compute_exact_summary
from logweir.operators.projection import with_column_evaluated_once


@dataclass(frozen=True)
class Route:
    """A path template and its HTTP methods. Each ``:name`` parameter matches one non-empty path segment."""

    template: str
    methods: tuple[str, ...]
    guest_methods: tuple[str, ...] = ()

    @property
    def ids(self) -> dict[str, int]:
        """Map each path parameter's snake_case name to its 1-based segment position."""
        return {
            re.sub("([A-Z])", r"_\1", segment[1:]).lower(): position
            for position, segment in enumerate(self.template.split("/"), start=1)
            if segment.startswith(":")
        }

    def matches(self, method: Column, url: Column) -> Column:
        segments = [
            "[^/]+" if part.startswith(":") else re.escape(part)
            for part in self.template.split("/")
        ]
        path_matches = (
            url.rlike(full_match_pattern("/".join(segments)))
            if self.ids
            else url == self.template
        )
        return method.isin(*self.methods) & path_matches


# The API's fifteen endpoints. All except registration and login require a token.
ROUTES = (
    Route("/api/users", ("POST", "DELETE"), guest_methods=("POST",)),
    Route("/api/users/_login", ("POST",), guest_methods=("POST",)),
    Route("/api/users/_current", ("GET", "PATCH")),
    Route("/api/contacts", ("GET", "POST")),
    Route("/api/contacts/:contactId", ("GET", "PUT", "DELETE")),
    Route("/api/contacts/:contactId/addresses", ("GET", "POST")),
    Route("/api/contacts/:contactId/addresses/:addressId", ("GET", "PUT", "DELETE")),
)

CONTACTS_PATH = "/api/contacts"
WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")


def match_routes(logs: DataFrame, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Add ``route``, one column per path parameter, and ``needs_token``. All are null if no route matches."""
    method = col("http_method")
    url = col("url")
    template = col("route")
    first_match = coalesce(
        *[when(route.matches(method, url), route.template) for route in routes]
    )
    path_params: dict[str, list[Column]] = {}
    is_public = lit(False)
    for route in routes:
        is_match = template == route.template
        for name, position in route.ids.items():
            path_params.setdefault(name, []).append(
                when(is_match, expr(f"split_part(url, '/', {position})"))
            )
        if route.guest_methods:
            is_public |= is_match & method.isin(*route.guest_methods)
    route_cols = {
        name: coalesce(*candidates) for name, candidates in path_params.items()
    }
    route_cols["needs_token"] = when(template.isNotNull(), ~is_public)
    return with_column_evaluated_once(logs, "route", first_match).withColumns(
        route_cols
    )


def compute_hourly_route_health(
    logs: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Compute request count, error counts, total bytes and exact p95 response time per hour and route."""
    labelled = match_routes(logs, routes).withColumns(
        {
            "hour_start": period_start("log_time", HOUR),
            "route": expr("coalesce(concat(http_method, ' ', route), 'other')"),
        }
    )
    sums = {
        "client_errors": expr("int(response_code BETWEEN 400 AND 499)"),
        "server_errors": expr("int(response_code BETWEEN 500 AND 599)"),
        "total_bytes": col("response_byte"),
    }
    summary = compute_exact_summary(
        labelled,
        ["hour_start", "route"],
        "response_time",
        {"p95_response_time": 0.95},
        sums,
    )
    return summary.selectExpr(
        "hour_start", "route", "count AS requests", *sums, "p95_response_time"
    )


def count_search_params(logs: DataFrame) -> DataFrame:
    """Count contact searches per distinct query string, then decode the query parameters."""
    query = col("param")
    return (
        logs.filter((col("http_method") == "GET") & (col("url") == CONTACTS_PATH))
        .groupBy(coalesce(query, lit("-")).alias("param"))
        .agg(count("*").alias("requests"))
        .withColumns(
            {
                **{
                    key: get_query_param(query, key)
                    for key in ("name", "email", "phone")
                },
                "page": get_int_query_param(query, "page", DEFAULT_PAGE),
                "size": get_int_query_param(query, "size", DEFAULT_PAGE_SIZE),
            }
        )
    )


def aggregate_traffic_by_contact_owner(
    logs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Requests under ``/api/contacts/<id>`` totalled per owner of the contact.

    The log is reduced to one row per contact before the join, so a popular contact weighs no more in
    the shuffle than any other.
    """
    per_contact = (
        logs.filter(col("url").startswith(f"{CONTACTS_PATH}/"))
        .groupBy(expr(f"split_part(url, '/', {CONTACTS_PATH.count('/') + 2}) AS id"))
        .agg(
            expr("count(*) AS requests"),
            count_if(col("http_method").isin(*WRITE_METHODS)).alias("writes"),
            expr("sum(response_byte) AS total_bytes"),
            expr("sum(response_time) AS total_time"),
        )
    )
    return (
        skew_join(per_contact, contacts.select("id", "user_id"), "id")
        .groupBy("user_id")
        .agg(
            expr("sum(requests) AS requests"),
            expr("count(*) AS contacts_touched"),
            expr("sum(writes) AS writes"),
            expr("sum(total_bytes) AS total_bytes"),
            expr("sum(total_time) / sum(requests) AS avg_response_time"),
        )
    )
