"""Apply admin requests: partial meter edits and monthly price lists.

Each request is accepted or rejected as a whole. Rejected requests are stored with the reason.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.json_values import (
    json_number,
    parse_json_object,
    json_text,
    json_type,
    member,
)
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import get_last_per_key, add_global_row_number
from meterlake.plans.identifiers import get_max_id
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store
from meterlake.tables import (
    FEES,
    INVOICE_PRICING,
    METERS,
    MULTIPLIER_TYPE,
    PRICES,
    Table,
)

REJECTED_REQUESTS = Table(
    "refused_requests",
    """request_id bigint, received_at timestamp_ntz, request_kind string, refusal string,
    body string""",
)

TEXT_FIELDS = (
    "slot_code",
    "description",
    "phase",
    "status",
    "owner_name",
    "parking_slot",
)
EDITABLE_FIELDS = (*TEXT_FIELDS, "multiplier", "is_active")

_AMOUNT_TYPES = PRICES | FEES
_MONTH_KEY = ["bill_year", "bill_month"]


def create_request(
    spark: SparkSession,
    kind: str,
    body: str,
    meter_id: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Create a single-row admin request, using the current epoch time in microseconds as its id."""
    now = datetime.now(UTC)
    return spark.range(1).select(
        lit(int(now.timestamp() * 1e6)).alias("request_id"),
        clock.timestamp_literal(now.replace(tzinfo=None)).alias("received_at"),
        lit(kind).alias("request_kind"),
        lit(meter_id).cast("bigint").alias("meter_id"),
        lit(year).cast("int").alias("bill_year"),
        lit(month).cast("int").alias("bill_month"),
        lit(body).alias("body"),
    )


def get_rejection_reason(store: Store, request: DataFrame) -> str | None:
    """Return why a processed request from `create_request` was rejected, or None if accepted."""
    rejected = (
        store.read(REJECTED_REQUESTS).join(request, "request_id", "left_semi").first()
    )
    return rejected.refusal if rejected else None


def _parse_requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(col("request_kind") == kind).withColumn(
        "fields", parse_json_object("body")
    )


def _validate_requests(
    store: Store, requests: DataFrame, *rejection_rules: tuple[str, Column]
) -> DataFrame:
    """Store rejected requests with the first matching reason, and return the valid requests."""
    reasons = (when(condition, reason) for reason, condition in rejection_rules)
    validated = checkpoint_reliably(
        requests.withColumn("refusal", coalesce(*reasons)).drop("fields")
    )
    store.append_missing(
        REJECTED_REQUESTS, validated.dropna(subset="refusal"), ["request_id"]
    )
    return validated.filter(col("refusal").isNull())


def _parse_edit_value(name: str) -> Column:
    """Parse a field's new value from an edit; return null if it is JSON null or the wrong type."""
    value = member("fields", name)
    if name == "multiplier":
        return json_number(value, MULTIPLIER_TYPE)
    if name == "is_active":
        return when(
            json_type(value) == "boolean", value.try_cast("boolean").cast("int")
        )
    return when(json_type(value) == "string", json_text(value))


def _validate_edits(store: Store, requests: DataFrame) -> DataFrame:
    """Return the valid edits, wrapping each provided value in a struct to preserve explicit nulls."""
    known_meters = store.read(METERS).select("meter_id", lit(True).alias("is_known"))
    edits = lookup(
        _parse_requests_of_kind(requests, "edit_meter"),
        known_meters,
        ["meter_id"],
        spread_by=["request_id"],
    )
    changes = {}
    rejection_rules = [
        ("unknown_meter", col("is_known").isNull()),
        ("unreadable_body", col("fields").isNull()),
    ]
    for name in EDITABLE_FIELDS:
        raw_value = member("fields", name)
        changes[name] = when(
            raw_value.isNotNull(), struct(_parse_edit_value(name).alias("to"))
        )
        rejection_rules.append(
            (f"bad_{name}", col(name)["to"].isNull() & (json_type(raw_value) != "null"))
        )
    return _validate_requests(store, edits.withColumns(changes), *rejection_rules)


def _apply_edits(meters: DataFrame, edits: DataFrame) -> DataFrame:
    """Update each field with the value from the latest edit that includes it."""
    last_changes, final_values = [], {}
    for name in EDITABLE_FIELDS:
        request_id_if_set = when(col(name).isNotNull(), col("request_id"))
        last_changes.append(max_by(name, request_id_if_set).alias(f"new_{name}"))
        change = col(f"new_{name}")
        final_values[name] = when(change.isNull(), col(name)).otherwise(change["to"])
    latest = edits.groupBy("meter_id").agg(
        count("*").alias("edits_applied"), *last_changes
    )
    return (
        meters.join(latest, "meter_id", "left")
        .withColumns(final_values)
        .select(*meters.columns, "edits_applied")
        .fillna({"is_active": 0, "edits_applied": 0})
    )


def edit_meters(store: Store, requests: DataFrame) -> DataFrame:
    """Apply the 'edit_meter' requests in order, and return all meters with ``edits_applied``.

    Only the fields present in a request are updated. An explicit null clears a field, except for
    ``is_active``, which is set to 0.
    """
    with store.transaction():
        edited = checkpoint_reliably(
            _apply_edits(store.read(METERS), _validate_edits(store, requests))
        )
        store.replace(METERS, edited)
    return edited


def save_prices(store: Store, requests: DataFrame) -> DataFrame:
    """Apply the 'save_pricing' requests, and return each month's pricing with its ``change`` type.

    The latest accepted request for a month overwrites all its amounts; omitted amounts default to 0.
    """
    amounts = {
        name: when(member("fields", name).isNull(), lit(0).cast(data_type)).otherwise(
            json_number(member("fields", name), data_type)
        )
        for name, data_type in _AMOUNT_TYPES.items()
    }
    with store.transaction():
        accepted = _validate_requests(
            store,
            _parse_requests_of_kind(requests, "save_pricing").withColumns(amounts),
            (
                "bad_month",
                col("bill_year").isNull() | ~coalesce_zero("bill_month").between(1, 12),
            ),
            ("unreadable_body", col("fields").isNull()),
            *((f"bad_{name}", col(name).isNull()) for name in _AMOUNT_TYPES),
        )
        updates = accepted.select(
            *_MONTH_KEY, "request_id", struct(*_AMOUNT_TYPES).alias("saved")
        )
        change_type = (
            when(col("request_id").isNull(), "kept")
            .when(col("pricing_id").isNull(), "inserted")
            .otherwise("updated")
        )
        pricing = (
            store.read(INVOICE_PRICING)
            .join(
                get_last_per_key(updates, _MONTH_KEY, ["request_id"]),
                _MONTH_KEY,
                "full",
            )
            .withColumns(
                {name: coalesce(col("saved")[name], name) for name in _AMOUNT_TYPES}
            )
            .select(
                "pricing_id",
                *_MONTH_KEY,
                *_AMOUNT_TYPES,
                change_type.alias("change"),
                "request_id",
            )
        )
        # New months have a null id and nulls sort first, so they get the next available ids.
        first_id = get_max_id(store, "pricing_id", INVOICE_PRICING) + 1
        pricing = add_global_row_number(
            pricing, ["pricing_id", *_MONTH_KEY], "next_id", first_id
        )
        pricing = pricing.withColumn("pricing_id", coalesce("pricing_id", "next_id"))
        store.replace(INVOICE_PRICING, pricing)
    return pricing.drop("next_id")
