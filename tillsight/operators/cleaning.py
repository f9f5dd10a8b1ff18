"""The raw order tables and the validation filters for order headers and lines."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillsight.config import Rules
from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.labels import first_matching_label
from tillsight.operators.key_filter import KeyFilter
from tillsight.operators.skew import HotKeys, skew_join

ORDER_COLUMNS = ("order_id", "customer_id", "channel", "total", "order_date")
CLEAN_STATUS = "clean"


@dataclass(frozen=True, eq=False)
class OrderBook:
    """The raw customer, employee, order header and order line tables.

    Only ``customers`` is assumed to have a unique key. Other keys may be null, duplicated or unmatched.
    """

    customers: DataFrame
    employees: DataFrame
    headers: DataFrame
    lines: DataFrame | None = None
    # Reuse the hot header keys of another book. Valid if these headers equal that book's or are a subset of them.
    header_keys_from: "OrderBook | None" = field(default=None, kw_only=True)

    @cached_property
    def staff_ids(self) -> DataFrame:
        return (
            self.employees.selectExpr("employee_id AS customer_id").dropna().distinct()
        )

    @cached_property
    def shoppers(self) -> DataFrame:
        """Non-employee customers, one row each. Only their orders are segmented and reported."""
        return exclude_employees(self.customers, self)

    @cached_property
    def _hot_in_headers(self) -> dict[str, HotKeys]:
        if self.header_keys_from:
            return self.header_keys_from._hot_in_headers
        return HotKeys.of_each(
            self.headers, customer_id=lit(True), order_id=isnotnull("order_id")
        )

    @property
    def hot_customers(self) -> HotKeys:
        return self._hot_in_headers["customer_id"]

    @property
    def hot_header_orders(self) -> HotKeys:
        return self._hot_in_headers["order_id"]

    @cached_property
    def hot_line_orders(self) -> HotKeys:
        return HotKeys(self.lines.dropna(subset="order_id"), "order_id")


def prefilter_by_order_ids(book: OrderBook, order_ids: DataFrame) -> OrderBook:
    """Return a book with all rows of the given orders, plus a few Bloom filter false positives.

    Nearly all other rows are dropped during the scan, so that a load does not shuffle the full history.
    """
    order_filter = KeyFilter(order_ids.dropna(subset="order_id"), "order_id")
    return replace(
        book,
        headers=order_filter.candidates(book.headers),
        lines=order_filter.candidates(book.lines),
    )


def exclude_employees(df: DataFrame, book: OrderBook) -> DataFrame:
    return df.join(book.staff_ids, "customer_id", "anti")


def filter_shopper_aggregates(df: DataFrame, book: OrderBook) -> DataFrame:
    """Drop employees and unknown customers from a table already aggregated to a few rows per customer.

    Filtering after the aggregation avoids an extra shuffle of the headers, and the customer key is no longer skewed.
    """
    return exclude_employees(
        df.join(book.customers.select("customer_id"), "customer_id", "semi"), book
    )


def filter_shopper_rows(df: DataFrame, book: OrderBook) -> DataFrame:
    """Drop employees and unknown customers from a table at order or line grain."""
    return skew_join(
        df,
        book.shoppers.select("customer_id"),
        "customer_id",
        "semi",
        left_hot=book.hot_customers,
    )


def filter_positive_orders(headers: DataFrame) -> DataFrame:
    return headers.filter("total > 0")


def filter_dated_orders(headers: DataFrame) -> DataFrame:
    return headers.filter("order_date IS NOT NULL")


def filter_valid_orders(headers: DataFrame) -> DataFrame:
    """Return headers with a positive total and an order date, regardless of customer."""
    return filter_dated_orders(filter_positive_orders(headers))


def filter_reportable_orders(headers: DataFrame, rules: Rules) -> DataFrame:
    """Return valid headers in the reporting period, filtering on the raw date column to allow predicate pushdown."""
    return filter_positive_orders(headers).filter(
        col("order_date") >= timestamp_ntz_literal(rules.report_start)
    )


def clean_orders(book: OrderBook, *columns: Column | str) -> DataFrame:
    """Return ``customer_id`` and the given columns for the valid headers of shoppers, including duplicates."""
    return filter_shopper_rows(
        filter_valid_orders(book.headers).select("customer_id", *columns), book
    )


def filter_positive_lines(lines: DataFrame) -> DataFrame:
    """Return the lines used in rollups: those with a positive total, which is renamed to ``amount``."""
    return lines.filter("total_computed > 0").withColumnRenamed(
        "total_computed", "amount"
    )


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Return the lines used in profiles: those with a positive total and a non-null ``product_id``."""
    return filter_positive_lines(lines).filter("product_id IS NOT NULL")


def with_validation_status(book: OrderBook) -> DataFrame:
    """Return every header with a ``verdict`` column holding its first rejection reason, or ``clean``."""
    accounts = book.customers.join(
        book.staff_ids.withColumn("is_staff", lit(True)), "customer_id", "left"
    )
    accounts = accounts.select(
        "customer_id", col("is_staff").isNotNull().alias("is_staff")
    )
    headers = book.headers.select(*ORDER_COLUMNS)
    joined = skew_join(
        headers, accounts, "customer_id", "left", left_hot=book.hot_customers
    )
    return joined.select(*ORDER_COLUMNS, _validation_status().alias("verdict"))


def _validation_status() -> Column:
    return first_matching_label(
        [
            (isnull("is_staff"), "unknown_customer"),
            (col("is_staff"), "employee"),
            (isnull("total") | (col("total") <= 0), "bad_total"),
            (isnull("order_date"), "no_date"),
        ],
        CLEAN_STATUS,
    )
