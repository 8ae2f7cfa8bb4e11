"""Typed scans of the exports and a bundle of the ten entity tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession

from loket.sources.schemas import ALL_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of one exported table under ``root``: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one export with its declared schema; nothing is inferred from the files."""
    return spark.read.schema(ALL_SCHEMAS[table]).parquet(table_path(root, table))


@dataclass(frozen=True)
class Tables:
    """The ten entity tables of one data set, as lazily scanned DataFrames.

    Operators take a ``Tables`` and return new DataFrames; writes return a new
    ``Tables`` built with :meth:`with_tables`, so a batch of changes is one
    immutable value that a snapshot publishes atomically.
    """

    accounts: DataFrame
    venues: DataFrame
    artists: DataFrame
    shows: DataFrame
    show_artists: DataFrame
    ticket_categories: DataFrame
    promotions: DataFrame
    seats: DataFrame
    ticket_orders: DataFrame
    tickets: DataFrame

    @staticmethod
    def names() -> list[str]:
        return [f.name for f in fields(Tables)]

    def with_tables(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.names()}


@dataclass(frozen=True)
class Edit:
    """A table of which some rows change or go: those whose ``key`` is one of ``keys``.

    ``change`` takes the table, or any part of it, and returns its new rows; all
    other rows pass through it as they are. A snapshot can so write only the
    files that hold rows to change. ``keys`` has one column. ``added`` are new rows.
    """

    before: DataFrame
    key: Column
    keys: DataFrame
    change: Callable[[DataFrame], DataFrame]
    added: DataFrame | None = None

    @property
    def after(self) -> DataFrame:
        rows = self.change(self.before)
        return rows if self.added is None else rows.unionByName(self.added)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Typed scans of all ten entity exports under ``root``."""
    return Tables(**{n: read_table(spark, root, n) for n in Tables.names()})


def distinct_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Tickets with verbatim repeated rows kept once.

    The export repeats a small share of ticket rows verbatim, and rows that
    share an id are copies, so dropping identical rows keeps one row per id.
    ``distinct`` runs as a hash aggregate with a map-side partial step, so a
    repeated id never gathers in one task. With ``columns``, only the id and
    those are read.
    """
    return (tickets.select("id", *columns) if columns else tickets).distinct()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: redelivered copies of a submission count once."""
    return requests.dropDuplicates(["request_id"])
