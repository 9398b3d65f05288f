"""Properties: patch batches equal sequential application; enrichment is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import ALL_DURATION_COLUMNS
from leadtime.operators import lifecycle, patches
from leadtime.sources.schemas import ORDER_COLUMNS, ORDER_PATCHES
from tests.test_lifecycle_cases import CANONICAL, orders_from

FIELDS = ["customer_name", "priority", "status", "quantity", "shipped_at", "delivered_at"]
T0 = dt.datetime(2026, 5, 1)

patch = st.fixed_dictionaries(
    {
        "order_id": st.integers(1, 3),
        "seq": st.integers(1, 6),
        "fields": st.lists(st.sampled_from(FIELDS), min_size=1, max_size=3, unique=True),
        "hour": st.integers(0, 400),
        "qty": st.one_of(st.none(), st.integers(-1, 9)),
        "status": st.sampled_from(["pending", "completed", "lost", None]),
    }
)


def patch_rows(items):
    """Made-up patches: each lists a few fields with values derived from the draw."""
    rows = []
    for i, p in enumerate(items, start=1):
        r = {f.name: None for f in ORDER_PATCHES.fields}
        r |= {"patch_id": i, "order_id": p["order_id"], "seq": p["seq"], "sent_at": T0 + dt.timedelta(hours=i),
              "set_fields": p["fields"], "customer_name": f"name-{i}", "priority": "high" if i % 2 else None,
              "status": p["status"], "quantity": p["qty"],
              "shipped_at": T0 + dt.timedelta(hours=p["hour"]), "delivered_at": T0 + dt.timedelta(hours=p["hour"] + 30)}
        rows.append(tuple(r[f.name] for f in ORDER_PATCHES.fields))
    return rows


def base_orders(spark):
    orders = lifecycle.enrich(orders_from(spark, [CANONICAL, CANONICAL, CANONICAL]))
    return orders.withColumn("created_at", F.col("received_at")).select(*ORDER_COLUMNS)


def canon(df):
    return sorted(map(repr, df.select(*ORDER_COLUMNS, "updated_at").collect()))


@settings(max_examples=4, deadline=None)
@given(st.lists(patch, min_size=1, max_size=8))
def test_batch_equals_one_by_one(spark, items):
    rows = patch_rows(items)
    all_patches = spark.createDataFrame(list(reversed(rows)), ORDER_PATCHES)
    batch = patches.apply_order_patches(base_orders(spark), all_patches)
    current = base_orders(spark)
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    last_sent = {}
    for r in ordered:
        one = spark.createDataFrame([r], ORDER_PATCHES)
        nxt = patches.apply_order_patches(current, one)
        accepted = patches.checked_patches(one).where("accepted").count() == 1
        if accepted:
            last_sent[r[1]] = max(last_sent.get(r[1], r[3]), r[3])
        current = nxt.select(*ORDER_COLUMNS)
    expected = current.withColumn(
        "updated_at",
        F.coalesce(
            F.element_at(F.create_map(*[x for k, v in last_sent.items() for x in (F.lit(k), F.lit(v))]), F.col("order_id"))
            if last_sent else F.lit(None).cast("timestamp_ntz"),
            F.col("created_at"),
        ),
    )
    assert canon(batch) == canon(expected)


def test_enrichment_is_idempotent(spark):
    once = lifecycle.enrich(orders_from(spark, [CANONICAL, {"order_placed_at": T0}]))
    twice = lifecycle.enrich(once.drop(*ALL_DURATION_COLUMNS, "sla_breach", "breached_stage", "bottleneck_stage",
                                       "sequence_valid"))
    cols = ALL_DURATION_COLUMNS + ["sla_breach", "breached_stage", "bottleneck_stage", "sequence_valid"]
    assert sorted(map(repr, once.select(*cols).collect())) == sorted(map(repr, twice.select(*cols).collect()))
