"""Sequential settlement of baskets that compete for an item's remaining stock.

Only claims on scarce items are processed here, without their message payloads. Items that share no
contested basket are independent, so each connected component is settled separately as a sorted
stream. Each task keeps constant-size state per item, so memory is bounded by the catalogue size.
"""

from __future__ import annotations

import sys
from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.settlement.claims import CLAIM_ORDER
from stockloop.operators.settlement.events import BASKET, DELIVERY
from stockloop.schemas import ITEM_KEY

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_SCHEMA = pa.struct(dict.fromkeys([*ITEM_KEY, "group"], pa.string()))
_OUTCOME_SCHEMA = pa.struct(
    {"event": pa.int64(), **dict.fromkeys(ITEM_KEY, pa.string())}
    | {"day": pa.int32(), "quantity": pa.int64()}
)


def build_claim_queues(claims: DataFrame) -> DataFrame:
    """Return claims that need sequential settlement, partitioned by item ``group`` and sorted."""
    scarce_claims = claims.filter("scarce")
    groups = (
        scarce_claims.filter(F.col("contested") & (F.col("upc") != F.col("anchor")))
        .select(*ITEM_KEY, "anchor")
        .distinct()
        .repartition("retail_id")
        .sortWithinPartitions("retail_id")
        .mapInArrow(_assign_item_groups, "retail_id string, upc string, group string")
    )
    return (
        scarce_claims.filter("contested or refused or refilling")
        .join(groups, ITEM_KEY, "left")
        .withColumn("group", F.coalesce("group", "upc"))
        .repartition("retail_id", "group")
        .sortWithinPartitions("retail_id", "group", *CLAIM_ORDER)
        .withColumn("day", F.unix_date(F.col("at").cast("date")))
        .drop("at", "seq", "stock_level", "scarce", "unlisted", "contested", "anchor")
    )


def settle_contested(claims: DataFrame) -> DataFrame:
    """Settle contested baskets and return one row per rejected ``event`` or overnight refill.

    Refill rows have a null ``event`` and hold the item key, ``quantity`` and arrival ``day``.
    Refills apply at the start of that day.
    """
    schema = "event bigint, retail_id string, upc string, day int, quantity bigint"
    return build_claim_queues(claims).mapInArrow(_settle_groups, schema)


@dataclass
class _ItemState:
    """An item's reorder status and its ``surplus`` over the lower bound since the last override."""

    on_order: bool
    due: int | None = None
    resets: int = 0
    surplus: int = 0


def _settle_sequentially(claims: Iterable) -> Iterator[tuple]:
    states: dict[str, _ItemState] = {}
    for event, lines in groupby(claims, lambda claim: claim.event):
        item_claims = [
            (states.setdefault(line.upc, _ItemState(line.in_restock)), line)
            for line in lines
        ]
        for state, claim in item_claims:
            if state.resets != claim.resets:
                state.resets, state.surplus = claim.resets, 0
            if state.due is not None and state.due <= claim.day:
                yield None, claim.retail_id, claim.upc, state.due, claim.reorder_quantity
                state.surplus += claim.reorder_quantity
                state.on_order, state.due = False, None
            if claim.step == DELIVERY:
                state.on_order = False
        if claim.step != BASKET:
            continue
        is_sold = not claim.refused and all(
            c.quantity <= c.floor + s.surplus for s, c in item_claims
        )
        if not is_sold and not claim.refused:
            yield event, None, None, None, None
        for state, claim in item_claims:
            remaining_stock = claim.floor + state.surplus - claim.quantity
            if (
                is_sold
                and claim.refilling
                and not state.on_order
                and remaining_stock < claim.rop
            ):
                state.on_order, state.due = True, claim.day + 1
            # The lower bound assumes a sale iff the claim is possible; adjust for the real outcome.
            state.surplus += (claim.possible - is_sold) * claim.quantity


def _settle_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(_iter_rows(batches), lambda claim: (claim.retail_id, claim.group))
    return _to_record_batches(
        (row for _, claims in groups for row in _settle_sequentially(claims)),
        _OUTCOME_SCHEMA,
    )


def _assign_item_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stores = groupby(_iter_rows(batches), lambda edge: edge.retail_id)
    assignments = (
        (store, *item)
        for store, edges in stores
        for item in _find_connected_components(edges).items()
    )
    return _to_record_batches(assignments, _GROUP_SCHEMA)


def _find_connected_components(edges: Iterable) -> dict[str, str]:
    """Map each UPC in one store's edges to the lowest UPC in its component, using union-find."""
    parents: dict[str, str] = {}

    def find_root(upc: str) -> str:
        while (parent := parents.setdefault(upc, upc)) != upc:
            parents[upc] = parents[parent]
            upc = parent
        return upc

    for edge in edges:
        lower, higher = sorted([find_root(edge.upc), find_root(edge.anchor)])
        parents[higher] = lower
    return {upc: find_root(upc) for upc in parents}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from map(namedtuple("Row", batch.schema.names), *columns)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.StructType
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, schema))
