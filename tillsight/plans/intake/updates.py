"""Update stored results incrementally, one load at a time, without a full recompute.

Headers and lines are each assigned to a load by their own ``loaded_at``, so they may arrive in different loads. Loads
are defined by their end timestamps in ascending order. A final ``None`` is an open-ended load of all remaining rows,
including those with a null ``loaded_at``.

The target records each load's row count. A load is skipped while its count is unchanged, so a scheduler can pass the
same list with one more end timestamp on each run. A load that has gained rows, as the open-ended one does, or an
open-ended load that has since been closed, is reprocessed and replaces its previous result. The source tables are
assumed to be append-only.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, size, when

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import timestamp_ntz_literal, month_start
from tillsight.functions.money import money_sum
from tillsight.operators.cleaning import (
    OrderBook,
    clean_orders,
    prefilter_by_order_ids,
    filter_positive_lines,
    filter_product_lines,
    filter_reportable_orders,
)
from tillsight.operators.facts import build_deduplicated_facts
from tillsight.operators.incremental import RunningTotals
from tillsight.operators.key_filter import KeyFilter
from tillsight.operators.rollups import sales_measures
from tillsight.operators.sales import SEGMENT_LABELS, build_sales_orders
from tillsight.session import materialize_with_stats, scratch_scope
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import BATCH_MARK
from tillsight.sources.versioned import VersionedTable
from tillsight.task_size import limit_task_size

DEFAULT_TOTALS_LOADS = (datetime(2019, 7, 1), datetime(2019, 10, 1), None)
DEFAULT_ROLLUP_LOADS = (datetime(2019, 12, 1), None)


@dataclass(frozen=True)
class Load:
    number: int
    start: datetime | None
    end: datetime | None
    rows: int

    @property
    def note(self) -> dict:
        return {"end": self.end and self.end.isoformat(), "rows": self.rows}

    @property
    def marks(self) -> dict:
        """The commit metadata stored with this load's result."""
        return {BATCH_MARK: self.number, f"load {self.number}": self.note}


def incremental_customer_totals(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    load_ends: Sequence[datetime | None] = DEFAULT_TOTALS_LOADS,
    compact: bool = False,
) -> DataFrame:
    """Incrementally update the stored per-customer totals and return their state as of each load.

    The totals are first and last order date, distinct order and product counts, and revenue. Each load writes only
    the affected customers. With ``compact``, the deltas of all loads are then compacted into one.
    """
    tables = open_source(spark, source)
    book = tables.order_book()
    warehouse = open_warehouse(tables, target)
    running_totals = RunningTotals(
        warehouse.table("customer_totals"),
        warehouse.table("customer_totals_ledger"),
        keys=["customer_id"],
        measures={"first_order": F.min, "last_order": F.max, "monetary": money_sum},
        distinct={"frequency": "order_id", "product_range": "product_id"},
    )
    measure_exprs = (
        "order_date AS first_order",
        "order_date AS last_order",
        "amount AS monetary",
    )
    with scratch_scope(), limit_task_size(book.headers, book.lines):
        for load, facts in _iter_pending_facts(
            running_totals.totals.table, book, load_ends
        ):
            running_totals.rewind(load.number - 1)
            running_totals.add(
                facts.selectExpr("*", *measure_exprs), load.number, load.marks
            )
    if compact:
        warehouse.compact("customer_totals")
        warehouse.compact("customer_totals_ledger")

    columns = (
        "customer_id",
        "first_order",
        "last_order",
        "frequency",
        "product_range",
        "monetary",
    )
    snapshots = (
        running_totals.totals.as_of(load_no).selectExpr(
            f"{load_no}L AS load_no", *columns
        )
        for load_no in range(1, len(load_ends) + 1)
    )
    return reduce(DataFrame.union, snapshots)


def late_order_rollup_update(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
    load_ends: Sequence[datetime | None] = DEFAULT_ROLLUP_LOADS,
) -> DataFrame:
    """Write a monthly segment rollup for the first load and update it for each later load, including late-arriving rows.

    Distinct counts are not additive, so each month with new rows is fully recomputed; other partitions are left
    unchanged. Returns the current rollup, with each group's revenue before the last load as ``previous_revenue``.
    """
    tables = open_source(spark, source)
    book, segments = tables.order_book_and("stored_segments")
    rollup = open_warehouse(tables, target).table("monthly_segment_rollup")
    group_keys = ["month_start", *SEGMENT_LABELS]

    for load in _get_pending_loads(
        rollup, _count_rows_per_load(book, load_ends), load_ends
    ):
        rollup.rewind(BATCH_MARK, load.number - 1)
        loaded = _filter_loaded_before(book, load.end)
        unchanged_months = set()
        if load.start is not None:
            affected_months = _find_affected_months(
                loaded, _is_loaded_between(load.start, load.end), rules
            )
            headers = loaded.headers.filter(_is_in_months(affected_months))
            loaded = replace(prefilter_by_order_ids(loaded, headers), headers=headers)
            unchanged_months = rollup.parts - affected_months
        grouped = (
            build_sales_orders(loaded, segments, rules)
            .withColumn("month_start", month_start("order_date"))
            .groupBy(group_keys)
        )
        rollup.write(
            grouped.agg(*sales_measures()).repartition("month_start"),
            col("month_start"),
            unchanged_months,
            load.marks,
        )

    previous_df = (
        rollup.as_of(BATCH_MARK, len(load_ends) - 1).read()
        if len(load_ends) > 1
        else rollup.read(parts=())
    )
    return rollup.read().join(
        previous_df.selectExpr(*group_keys, "revenue AS previous_revenue"),
        group_keys,
        "left",
    )


def _count_rows_per_load(
    book: OrderBook,
    load_ends: Sequence[datetime | None],
    per_order_loads: Collection[int] = (),
) -> DataFrame:
    """Count headers and lines per ``load_no``, broken down by ``order_id`` for the loads in ``per_order_loads``."""
    if any(
        start is None or (end is not None and end <= start)
        for start, end in pairwise(load_ends)
    ):
        raise ValueError("Load ends must rise, and only the last one may be open")
    end_times = lit([end.isoformat() for end in load_ends if end]).cast(
        "array<timestamp_ntz>"
    )
    num_prior_loads = size(
        F.filter(end_times, lambda end: isnull("loaded_at") | (end <= col("loaded_at")))
    )
    df = book.headers.select("order_id", "loaded_at").union(
        book.lines.select("order_id", "loaded_at")
    )
    order_id = when(col("load_no").isin(*per_order_loads), col("order_id")).alias(
        "order_id"
    )
    return (
        df.withColumn("load_no", num_prior_loads + 1)
        .groupBy("load_no", order_id)
        .count()
    )


def _get_pending_loads(
    table: VersionedTable, load_counts: DataFrame, load_ends: Sequence[datetime | None]
) -> list[Load]:
    """Return the first load that is new or has changed since it was committed to ``table``, and all later loads."""
    rows_per_load = dict(load_counts.groupBy("load_no").sum("count").collect())

    pending = []
    for load_no, (start, end) in enumerate(pairwise([None, *load_ends]), start=1):
        load = Load(load_no, start, end, rows_per_load.get(load_no, 0))
        committed = table.marks.get(f"load {load_no}", {})
        if committed.get("end") not in (None, load.note["end"]):
            raise ValueError(
                f"Load {load_no} was taken in with the end {committed['end']} and cannot be moved to {end}"
            )
        if pending or committed != load.note:
            pending.append(load)
    return pending


def _iter_pending_facts(
    table: VersionedTable, book: OrderBook, load_ends: Sequence[datetime | None]
) -> Iterator[tuple[Load, DataFrame]]:
    """Yield each pending load with its incremental fact rows.

    The pass that counts rows per load also lists the order IDs of new loads. All loads except the initial one share a
    single extract of those orders, so the number of source scans does not grow with the number of loads.
    """
    new_load_numbers = range(table.marks.get(BATCH_MARK, 1) + 1, len(load_ends) + 1)
    load_counts = materialize_with_stats(
        _count_rows_per_load(book, load_ends, new_load_numbers)
    )
    loads = _get_pending_loads(table, load_counts, load_ends)
    if loads and loads[0].start is None:
        initial_load, *loads = loads
        yield initial_load, _build_incremental_facts(
            _filter_loaded_before(book, initial_load.end), initial_load
        )
    if not loads:
        return

    pending_numbers = [load.number for load in loads]
    if pending_numbers[0] not in new_load_numbers:
        # The counts revealed that an earlier load needs reprocessing, so recount to get its order IDs too.
        load_counts = materialize_with_stats(
            _count_rows_per_load(
                _filter_loaded_since(book, loads[0].start), load_ends, pending_numbers
            )
        )
    extract = _materialize_order_subset(
        _filter_loaded_before(book, loads[-1].end), load_counts
    )
    for load in loads:
        order_ids = (
            load_counts.filter(col("load_no") == load.number)
            if len(loads) > 1
            else None
        )
        yield load, _build_incremental_facts(extract, load, order_ids)


def _materialize_order_subset(book: OrderBook, order_ids: DataFrame) -> OrderBook:
    """Materialize the headers, lines and customers of the given orders. The result may include false positives."""
    book = prefilter_by_order_ids(book, order_ids)
    headers = materialize_with_stats(book.headers)
    lines = materialize_with_stats(book.lines.drop("status"))
    customers = materialize_with_stats(
        KeyFilter(headers, "customer_id").candidates(book.customers)
    )
    return replace(book, customers=customers, headers=headers, lines=lines)


def _is_loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Build a predicate for ``loaded_at`` in ``[start, end)``. Nulls match only when ``end`` is ``None``."""
    loaded_at = col("loaded_at")
    lower_bound = (
        lit(True) if start is None else loaded_at >= timestamp_ntz_literal(start)
    )
    return (
        lower_bound | loaded_at.isNull()
        if end is None
        else lower_bound & (loaded_at < timestamp_ntz_literal(end))
    )


def _filter_loaded_before(book: OrderBook, end: datetime | None) -> OrderBook:
    is_loaded = _is_loaded_between(None, end)
    return replace(
        book, headers=book.headers.filter(is_loaded), lines=book.lines.filter(is_loaded)
    )


def _filter_loaded_since(book: OrderBook, start: datetime) -> OrderBook:
    is_recent = _is_loaded_between(start, None)
    return replace(
        book, headers=book.headers.filter(is_recent), lines=book.lines.filter(is_recent)
    )


def _build_incremental_facts(
    book: OrderBook, load: Load, order_ids: DataFrame | None = None
) -> DataFrame:
    """Build the facts whose header and line both arrived by the end of ``load``, at least one of them in this load.

    Loads that share a ``book`` reuse its hot keys, and each prefilters it to its own ``order_ids``.
    """
    loaded = _filter_loaded_before(book, load.end)
    is_new = _is_loaded_between(load.start, load.end)
    if order_ids is not None:
        loaded = prefilter_by_order_ids(loaded, order_ids)
    loaded = replace(loaded, header_keys_from=book)
    headers = clean_orders(
        loaded, "order_id", "order_date", is_new.alias("has_new_header")
    )
    lines = filter_product_lines(loaded.lines).select(
        "order_id", "product_id", "amount", is_new.alias("has_new_line")
    )
    return build_deduplicated_facts(headers, lines, book).filter(
        "has_new_header OR has_new_line"
    )


def _is_in_months(month_starts: Collection[str]) -> Column:
    """Match the given months with ranges on ``order_date``, since a derived month would prevent predicate pushdown."""
    start_literals = (f"TIMESTAMP_NTZ '{day}'" for day in sorted(month_starts))
    predicates = (
        f"order_date >= {start} AND order_date < {start} + INTERVAL 1 MONTH"
        for start in start_literals
    )
    return expr(" OR ".join(predicates) or "false")


def _find_affected_months(book: OrderBook, is_new: Column, rules: Rules) -> set[str]:
    """Return the start dates of reportable months that contain a new header or an order with a new line."""
    headers = filter_reportable_orders(book.headers, rules).withColumn(
        "month", month_start("order_date")
    )
    amended_ids = (
        filter_positive_lines(book.lines).filter(is_new).select("order_id").distinct()
    )
    candidate_orders = (
        KeyFilter(amended_ids, "order_id")
        .candidates(headers)
        .select("order_id", "month")
        .distinct()
    )
    amended_orders = candidate_orders.join(amended_ids, "order_id", "semi")
    affected_months = amended_orders.select("month").union(
        headers.filter(is_new).select("month")
    )
    return {row.month.isoformat() for row in affected_months.distinct().collect()}
