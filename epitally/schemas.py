"""Schemas, column names and constants for the two message feeds and the stored tables."""

from typing import NamedTuple

# The broker's message envelope; `value` holds the JSON payload.
ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
ENVELOPE_SCHEMA = "key BINARY, value BINARY, topic STRING, partition BIGINT, offset BIGINT, timestamp TIMESTAMP"

# Sort key for send order. The highest value is the latest message, regardless of arrival time.
SEND_ORDER = ("timestamp", "partition", "offset")

# Active, confirmed, suspected, recovered and fatal case counts, and their daily increments.
COUNT_COLUMNS = (
    "currentConfirmedCount",
    "confirmedCount",
    "suspectedCount",
    "curedCount",
    "deadCount",
)
INCREMENT_COLUMNS = (
    "currentConfirmedIncr",
    "confirmedIncr",
    "suspectedCountIncr",
    "curedIncr",
    "deadIncr",
)
TREND_MEASURES = (
    "confirmedIncr",
    "confirmedCount",
    "suspectedCount",
    "curedCount",
    "deadCount",
)

LOCATION_NAME_COLUMNS = ("provinceName", "provinceShortName", "cityName")
LOCATION_ID_COLUMNS = ("locationId", "pid")
REPORT_DETAILS = ("cities", "statisticsData", "datetime")
REPORT_FIELDS = (
    *LOCATION_NAME_COLUMNS,
    *COUNT_COLUMNS,
    *LOCATION_ID_COLUMNS,
    *REPORT_DETAILS,
)

# The pseudo-city under which a province reports cases imported from abroad.
IMPORTED_LABEL = "境外输入"


class Category(NamedTuple):
    """A supply movement category: its feed label, ledger column and sign of the stock change."""

    label: str
    column: str
    sign: int


# The movement categories that producers use.
PURCHASED = Category("采购", "purchased", 1)
ALLOCATED = Category("下拨", "allocated", 1)
DONATED = Category("捐赠", "donated", 1)
CONSUMED = Category("消耗", "consumed", -1)
DEMANDED = Category("需求", "demanded", -1)
CATEGORIES = (PURCHASED, ALLOCATED, DONATED, CONSUMED, DEMANDED)

# The supply feed's topic and the ledger's consumer group.
SUPPLY_TOPIC = "supplies"
LEDGER_GROUP = "ledger"

MOVEMENT_FIELDS = ("name", "from", "count")
LEDGER_TOTALS = (*(category.column for category in CATEGORIES), "stock")


class Layout(NamedTuple):
    """A keyed table's DDL schema and primary key columns."""

    schema: str
    keys: tuple[str, ...]


def columns_ddl(names: tuple[str, ...], sql_type: str) -> str:
    """Build the DDL for several columns of the same type."""
    return ", ".join(f"{name} {sql_type}" for name in names)


LEDGER_LAYOUT = Layout(
    f"name STRING, {columns_ddl(LEDGER_TOTALS, 'BIGINT')}", ("name",)
)

# `offset` is the next offset the consumer group will read.
OFFSETS_LAYOUT = Layout(
    "topic STRING, partition BIGINT, groupid STRING, offset BIGINT",
    ("topic", "partition", "groupid"),
)

POPULATION_LAYOUT = Layout("locationId BIGINT, population BIGINT", ("locationId",))
