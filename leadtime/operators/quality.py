"""Record checks: field rules, milestone sequence and duration plausibility.

Field rules are data, one ``(column, rule, failed)`` triple each, listed in the
column order of their table.  The same list drives intake (accept or
quarantine) and the record contract report, so the two never disagree.
Every check is a scalar expression; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import MAX_STAGE_HOURS, MILESTONES, STAGES, sequence_violations
from leadtime.functions.text import email_ok, shortest_decimal, timestamp_text

# Order statuses an order may have.
ORDER_STATUSES = ["pending", "processing", "completed", "cancelled"]
# Stage names a stage-log entry may carry.
STAGE_LOG_NAMES = [
    "order_placed",
    "order_confirmed",
    "processing",
    "quality_check",
    "packaging",
    "shipped",
    "out_for_delivery",
    "delivered",
]

Rule = tuple[str, str, Column]


def _missing(c: str) -> Rule:
    return (c, "missing", F.col(c).isNull())


def _too_long(c: str, n: int) -> Rule:
    return (c, "too_long", F.length(F.col(c)) > n)


def order_rules() -> list[Rule]:
    """Field rules of an order, in column order; defaults must be applied first."""
    return [
        _missing("order_number"),
        _too_long("order_number", 50),
        _missing("customer_name"),
        _too_long("customer_name", 255),
        ("customer_email", "format", F.col("customer_email").isNotNull() & ~email_ok("customer_email")),
        _missing("product_name"),
        _too_long("product_name", 255),
        _missing("quantity"),
        ("quantity", "range", F.col("quantity") < 1),
        _too_long("priority", 20),
        ("status", "enum", F.col("status").isNotNull() & ~F.col("status").isin(ORDER_STATUSES)),
    ]


def order_patch_rules() -> list[Rule]:
    """Rules a patch must pass: listed required fields may not be cleared,
    quantity stays positive, status stays known and email well formed."""

    def listed(c: str) -> Column:
        return F.array_contains(F.col("set_fields"), c)

    return [
        ("customer_name", "missing", listed("customer_name") & F.col("customer_name").isNull()),
        ("customer_email", "format", listed("customer_email") & F.col("customer_email").isNotNull() & ~email_ok("customer_email")),
        ("product_name", "missing", listed("product_name") & F.col("product_name").isNull()),
        ("quantity", "missing", listed("quantity") & F.col("quantity").isNull()),
        ("quantity", "range", listed("quantity") & (F.col("quantity") < 1)),
        ("status", "missing", listed("status") & F.col("status").isNull()),
        ("status", "enum", listed("status") & F.col("status").isNotNull() & ~F.col("status").isin(ORDER_STATUSES)),
    ]


def stage_entry_rules() -> list[Rule]:
    """Field rules of a stage-log entry; a null status must default first."""
    return [
        _missing("stage_name"),
        ("stage_name", "enum", F.col("stage_name").isNotNull() & ~F.col("stage_name").isin(STAGE_LOG_NAMES)),
        _missing("stage_order"),
        ("stage_order", "range", F.col("stage_order") < 0),
        _too_long("status", 50),
    ]


def demand_rules() -> list[Rule]:
    """Field rules of a demand observation."""
    return [
        _missing("product_id"),
        _too_long("product_id", 100),
        _missing("product_name"),
        _too_long("product_name", 255),
        _too_long("category", 100),
        _missing("record_date"),
        _missing("quantity_sold"),
        ("quantity_sold", "range", F.col("quantity_sold") < 0),
        ("revenue", "range", F.col("revenue") < 0),
        ("inventory_level", "range", F.col("inventory_level") < 0),
    ]


def reasons(rules: list[Rule]) -> Column:
    """``'{column}:{rule}'`` for every failed rule, in rule order."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(f"{c}:{r}")) for c, r, failed in rules])
    )


def passes(rules: list[Rule]) -> Column:
    """True when no rule fails (cheaper than building the reasons array)."""
    ok = F.lit(True)
    for _, _, failed in rules:
        ok = ok & ~F.coalesce(failed, F.lit(False))
    return ok


def order_defaults(df: DataFrame) -> DataFrame:
    """Null priority means 'normal' and null status 'pending'."""
    return df.withColumns(
        {
            "priority": F.coalesce(F.col("priority"), F.lit("normal")),
            "status": F.coalesce(F.col("status"), F.lit("pending")),
        }
    )


def sequence_errors() -> Column:
    """'{name} ({time}) is before {previous name} ({previous time})' per violation."""
    msgs = []
    for i, (name, prev_name, bad) in enumerate(sequence_violations(), start=1):
        earlier = [MILESTONES[j] for j in range(i - 1, -1, -1)]
        prev_time = F.coalesce(*[F.col(c) for c in earlier])
        msgs.append(
            F.when(
                bad,
                F.concat(
                    F.lit(f"{name} ("),
                    timestamp_text(name),
                    F.lit(") is before "),
                    prev_name,
                    F.lit(" ("),
                    timestamp_text(prev_time),
                    F.lit(")"),
                ),
            )
        )
    return F.array_compact(F.array(*msgs))


def adjacent_pair_errors() -> Column:
    """'Invalid sequence: {end} is before {start}' per inverted adjacent pair."""
    msgs = [
        F.when(F.col(end) < F.col(start), F.lit(f"Invalid sequence: {end} is before {start}"))
        for _, start, end, _ in STAGES
    ]
    return F.array_compact(F.array(*msgs))


def presence_flags() -> dict[str, Column]:
    names = ["has_placed", "has_confirmed", "has_processing_completed", "has_shipped", "has_delivered"]
    return {n: F.col(m).isNotNull() for n, m in zip(names, MILESTONES)}


def all_present() -> Column:
    ok = F.lit(True)
    for m in MILESTONES:
        ok = ok & F.col(m).isNotNull()
    return ok


def duration_errors() -> Column:
    """'{column} exceeds 180 days ({value} hours)' per stage duration over 4320 hours."""
    msgs = [
        F.when(
            F.col(dur) > MAX_STAGE_HOURS,
            F.concat(F.lit(f"{dur} exceeds 180 days ("), shortest_decimal(dur), F.lit(" hours)")),
        )
        for _, _, _, dur in STAGES
    ]
    return F.array_compact(F.array(*msgs))


def required_field_errors() -> Column:
    """Messages for missing required fields and a non-positive quantity.

    An empty string or a zero counts as missing; white space alone does not.
    """
    msgs = []
    for c in ["order_number", "customer_name", "product_name"]:
        msgs.append(F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(f"Required field missing: {c}")))
    msgs.append(F.when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit("Required field missing: quantity")))
    msgs.append(
        F.when(
            F.col("quantity") <= 0,
            F.concat(F.lit("Quantity must be positive integer, got "), F.col("quantity").cast("string")),
        )
    )
    return F.array_compact(F.array(*msgs))


def any_milestone() -> Column:
    present = F.lit(False)
    for m in MILESTONES:
        present = present | F.col(m).isNotNull()
    return present
