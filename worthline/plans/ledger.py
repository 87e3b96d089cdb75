"""The load ledger, which tracks incremental loads independently for each bronze table.

A load compares its source batch with the ledger using a count and a hash per run. New runs are
loaded in full; response ids are compared with receipts only if a run has changed since it was
loaded. Rows and receipts are published first. Ledger entries are written last, with counts taken
from the stored tables, so the ledger never records a row that wasn't written.

Entries apply only to the table version they were written for, so an overwritten table is fully
reloaded. Like every table, the ledger supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    explode,
    ifnull,
    lit,
    when,
)

from worthline.functions.times import timestamp_literal, utc_now
from worthline.operators import ledger
from worthline.operators.checks import require
from worthline.operators.joins import (
    BROADCAST_ROWS,
    semi_join_keys,
    skew_safe_left_join,
)
from worthline.operators.ledger import ACCOUNT_KEY, RUN_KEY
from worthline.schemas.bronze import LOAD_LEDGER, LOAD_RECEIPTS
from worthline.schemas.table import Table
from worthline.session import checkpoint_with_metrics
from worthline.sources.warehouse import TableData, RowCounts, Warehouse

DateFilter = Collection[date] | None


class SourceBatch(NamedTuple):
    """A batch of responses with per-run summaries, fetch dates and a hash of all response ids."""

    responses: DataFrame
    deliveries: DataFrame
    days: list[date]
    id_hash: Decimal | None

    @classmethod
    def of(
        cls, responses: DataFrame, days: Iterable[date] | None = None
    ) -> SourceBatch:
        """Summarise the responses for ``days`` (all by default) in one scan, without reading bodies."""
        if days is not None:
            responses = responses.filter(col("fetch_date").isin(list(days)))
        deliveries, stats = checkpoint_with_metrics(
            ledger.deliveries(responses),
            days=collect_set("fetch_date"),
            id_hash=F.sum("delivery_hash"),
        )
        return cls(responses, deliveries, sorted(stats["days"]), stats["id_hash"])


class PendingLoad(NamedTuple):
    """The part of a source batch that has not yet been loaded into the target tables.

    Attributes:
        accounts: The (table, run) pairs with new or changed source data.
        owed: The pending response ids, each with the names of its target tables.
        responses: The pending responses, possibly with others from the same runs.
        tables: The tables that have pending responses.
        is_whole: Whether every (table, run) pair needs its entire run loaded.
    """

    accounts: DataFrame
    account_count: int
    days: list[date]
    owed: DataFrame
    responses: DataFrame
    tables: list[Table]
    is_whole: bool

    def address(self, responses: DataFrame) -> DataFrame:
        """Add an ``owed_to`` column listing the tables that still need each response, or null."""
        if not self.is_whole:
            return responses.join(
                self.owed.select("response_id", "owed_to"), "response_id", "left"
            )
        tables_by_run = self.accounts.groupBy(*RUN_KEY).agg(
            collect_set("table_name").alias("owed_to")
        )
        return skew_safe_left_join(
            responses, tables_by_run, RUN_KEY, self.account_count
        )

    def runs_of(self, table: Table) -> DataFrame:
        """Return the runs that have pending responses for ``table``."""
        if self.is_whole:
            return self.accounts.filter(col("table_name") == table.name).select(
                *RUN_KEY
            )
        return (
            self.owed.filter(array_contains("owed_to", table.name))
            .select(*RUN_KEY)
            .distinct()
        )


class Ledger:
    """A warehouse's load ledger, scoped to a set of tables."""

    def __init__(self, warehouse: Warehouse, tables: Collection[Table]):
        if not tables:
            raise ValueError("name at least one table")
        self.warehouse = warehouse
        self.tables = list(dict.fromkeys(tables))

    def entries(self, days: DateFilter = None) -> DataFrame:
        """Read the entries for the current table versions, optionally filtered to ``days``."""
        versions = [
            f"{table.name}@{self.warehouse.version(table)}" for table in self.tables
        ]
        is_current = concat_ws("@", "table_name", "table_version").isin(versions)
        return self.warehouse.read(LOAD_LEDGER, days).filter(is_current)

    def debt(self, batch: SourceBatch) -> PendingLoad | None:
        """Return the pending load, if any. Ids are compared only if a loaded run has changed."""
        open_accounts, account_stats = checkpoint_with_metrics(
            ledger.find_open_accounts(
                batch.deliveries, self.entries(batch.days), self.tables
            ),
            count=F.count("*"),
            days=collect_set("fetch_date"),
            tables=collect_set("table_name"),
            begun=F.count("attempts"),
        )
        count = account_stats["count"]
        days = sorted(account_stats["days"])
        if not count:
            return None

        day_responses = batch.responses.filter(col("fetch_date").isin(days))
        routed_ids = ledger.route_to_tables(
            day_responses.select(*RUN_KEY, "response_id", "endpoint"), self.tables
        )
        candidate_ids = semi_join_keys(
            routed_ids, open_accounts.select(*ACCOUNT_KEY), count
        )
        run_responses = semi_join_keys(
            day_responses, open_accounts.select(*RUN_KEY), count
        )
        if not account_stats["begun"]:
            pending_tables = [
                table for table in self.tables if table.name in account_stats["tables"]
            ]
            pending_ids = ledger.find_pending_responses(candidate_ids, self.tables)
            return PendingLoad(
                open_accounts,
                count,
                days,
                pending_ids,
                run_responses,
                pending_tables,
                True,
            )

        pending_ids, pending_counts = checkpoint_with_metrics(
            ledger.find_pending_responses(
                candidate_ids, self.tables, self._receipts(days, open_accounts, count)
            ),
            _all=F.count("*"),
            **{
                t.name: count_if(array_contains("owed_to", t.name)) for t in self.tables
            },
        )
        # With too many ids to broadcast, decode whole runs to avoid shuffling the response bodies.
        responses = run_responses
        if pending_counts["_all"] <= BROADCAST_ROWS:
            responses = semi_join_keys(
                day_responses, pending_ids.select("response_id"), pending_counts["_all"]
            )
        pending_tables = [table for table in self.tables if pending_counts[table.name]]
        return PendingLoad(
            open_accounts, count, days, pending_ids, responses, pending_tables, False
        )

    def settle(self, pending: PendingLoad, table_data: TableData) -> RowCounts:
        """Publish the rows of a pending load, then record the stored row counts in the ledger.

        Rows already written by an interrupted load or a stream are recorded too. Nothing is
        recorded if rows from earlier entries for the same runs are missing. Returns the written row
        counts; for tables that overwrite whole runs, only new rows are counted.
        """
        attempt_id = uuid.uuid4().hex
        receipts = pending.owed.select(
            "*",
            explode("owed_to").alias("table_name"),
            lit(attempt_id).alias("attempt"),
        )
        written_counts = self.warehouse.load({**table_data, LOAD_RECEIPTS: receipts})

        attempts = array_append(ifnull("attempts", array()), attempt_id)
        updated_accounts = pending.accounts.withColumn("attempts", attempts)
        stored = self._stored(
            pending.days,
            self._receipts(pending.days, updated_accounts, pending.account_count),
        )
        entries, stats = checkpoint_with_metrics(
            ledger.build_ledger_entries(pending.accounts, stored, attempt_id),
            _unbalanced=F.min(when(~col("is_balanced"), concat_ws(" ", *ACCOUNT_KEY))),
            **{
                table.name: F.sum(
                    when(col("table_name") == table.name, col("rows_added"))
                )
                for table in table_data
            },
        )
        require(
            not stats["_unbalanced"],
            f"{stats['_unbalanced']}: rows differ from the ledger",
        )
        for table in (table for table in table_data if table.accumulates):
            require(
                stats[table.name] >= written_counts[table],
                f"{table}: rows lack a receipt",
            )

        versions = (
            lit(x) for t in self.tables for x in (t.name, self.warehouse.version(t))
        )
        audit_columns = {
            "load_no": lit(self.warehouse.next_id(LOAD_LEDGER)),
            "table_version": create_map(*versions)[col("table_name")],
            "attempt": lit(attempt_id),
            "loaded_at": timestamp_literal(utc_now()),
        }
        self.warehouse.load({LOAD_LEDGER: entries.withColumns(audit_columns)})
        return {
            t: written_counts[t] if t.accumulates else stats[t.name] for t in table_data
        }

    def audit(self, days: DateFilter = None) -> DataFrame:
        """Reconcile each table's stored row counts per run against the ledger."""
        accounts = ledger.accounts(self.entries(days))
        return ledger.reconcile_accounts(
            accounts, self._stored(days, self._receipts(days, accounts))
        )

    def require_balanced(self, days: DateFilter = None) -> None:
        """Fail the job if a table's stored rows for any run differ from the ledger."""
        example = F.min(concat_ws(" ", *ACCOUNT_KEY))
        count, first_mismatch = (
            self._mismatches(days).agg(F.count("*"), example).first()
        )
        require(
            not count,
            f"the rows of {count} runs differ from the ledger, as in {first_mismatch}",
        )

    def reopen(self, days: DateFilter = None) -> int:
        """Delete the entries of mismatched runs so the next load restores their missing responses.

        Returns the number of (table, run) pairs reopened.
        """
        mismatches, stats = checkpoint_with_metrics(
            self._mismatches(days), count=F.count("*")
        )
        if stats["count"]:
            remaining_entries = self.warehouse.read(LOAD_LEDGER).join(
                mismatches, ACCOUNT_KEY, "left_anti"
            )
            self.warehouse.replace({LOAD_LEDGER: remaining_entries})
        return stats["count"]

    def _mismatches(self, days: DateFilter) -> DataFrame:
        return (
            self.audit(days).filter(col("verdict") == "mismatch").select(*ACCOUNT_KEY)
        )

    def _receipts(
        self, days: DateFilter, accounts: DataFrame, count: int | None = None
    ) -> DataFrame:
        return ledger.filter_valid_receipts(
            self.warehouse.read(LOAD_RECEIPTS, days), accounts, count
        )

    def _stored(self, days: DateFilter, receipts: DataFrame) -> DataFrame:
        tables = {
            table: self.warehouse.read(table, days, lineage=True)
            for table in self.tables
        }
        return ledger.with_stored_row_counts(receipts, tables)
