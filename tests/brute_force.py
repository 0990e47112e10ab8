"""Brute-force reference implementations of the sequential logic, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

from stockloop.queries.common import MESSAGES_CTE, STOCK_COUNTED_AT
from tests.building import read_rows
from tests.comparing import run_sql


class InventorySimulator:
    """Simulates inventory for all stores, recording basket outcomes, reorders and stockouts."""

    def __init__(self, stock: list[dict]) -> None:
        self.items = {
            (row["retail_id"], row["upc"]): row
            | {
                "opening_units": row["stock_level"],
                "sold_units": 0,
                "delivered_units": 0,
            }
            for row in stock
        }
        self.baskets: list[dict] = []
        self.orders: list[dict] = []
        self.blocks: dict[tuple, Counter] = defaultdict(Counter)
        self.spells = defaultdict(list)
        for key, item in self.items.items():
            if item["stock_level"] <= 0:
                self.spells[key].append([None, None])

    def deliver(self, delivery: dict) -> None:
        key = (delivery["retail_id"], delivery["upc"])
        if key in self.items:
            self._move(key, delivery["quantity"], delivery["ts"])
            self.items[key]["delivered_units"] += delivery["quantity"]
            self.items[key]["in_restock"] = False

    def count(self, key: tuple, level: int, ts: object) -> None:
        self._move(key, level - self.items[key]["stock_level"], ts)

    def sell(self, basket: dict) -> None:
        reason, requested = self._check(basket)
        order_offset = len(self.orders)
        for key, units in requested.items():
            item = self.items[key]
            self._move(key, -units, basket["ts"])
            item["sold_units"] += units
            if item["stock_level"] < item["rop"] and not item["in_restock"]:
                item["in_restock"] = True
                self.orders.append(
                    {
                        "trigger_seq": basket["seq"],
                        "retail_id": key[0],
                        "upc": key[1],
                        "ts": basket["ts"],
                        "quantity": item["reorder_quantity"],
                    }
                )
        outcome = {
            "reason": reason,
            "accepted": reason is None,
            "units": sum(requested.values()),
        }
        self.baskets.append(
            basket | outcome | {"orders_raised": len(self.orders) - order_offset}
        )

    def _check(self, basket: dict) -> tuple[str | None, dict]:
        if not basket["well_formed"]:
            return "malformed", {}
        if any((line["quantity"] or 0) <= 0 for line in basket["shopping_list"]):
            return "bad_quantity", {}
        requested = Counter()
        for line in basket["shopping_list"]:
            requested[basket["retail_id"], line["upc"]] += line["quantity"]
        if any(key not in self.items for key in requested):
            return "unlisted", {}
        understocked_keys = [
            key for key in requested if requested[key] > self.items[key]["stock_level"]
        ]
        for key in understocked_keys:
            self.blocks[key].update(
                blocked_baskets=1,
                sole_blocks=int(len(understocked_keys) == 1),
                missing_units=requested[key] - self.items[key]["stock_level"],
            )
        return ("short_stock", {}) if understocked_keys else (None, requested)

    def _move(self, key: tuple, delta: int, ts: object) -> None:
        old_level = self.items[key]["stock_level"]
        self.items[key]["stock_level"] = new_level = old_level + delta
        if old_level > 0 >= new_level:
            self.spells[key].append([ts, None])
        elif new_level > 0 >= old_level:
            self.spells[key][-1][1] = ts


def read_till_baskets(data_dir: str) -> list[dict]:
    """Return the parsed messages from the till topics."""
    return run_sql(data_dir, f"WITH {MESSAGES_CTE} FROM messages WHERE feed = 'till'")


def replay(data_dir: str, clock: str = "ts") -> InventorySimulator:
    """Replay baskets and deliveries in time order; ``clock`` is the basket timestamp column."""
    simulator = InventorySimulator(read_rows(data_dir, "store_stock"))
    events = [
        (row[clock], 1, row["seq"], row)
        for row in read_till_baskets(data_dir)
        if row[clock]
    ]
    events += [
        (row["ts"], 0, row["seq"], row)
        for row in read_rows(data_dir, "order_messages")
        if row["kind"] == "delivery"
        and row["ts"] >= STOCK_COUNTED_AT
        and row["quantity"]
    ]
    for _, is_basket, _, row in sorted(events):
        (simulator.sell if is_basket else simulator.deliver)(row)
    return simulator


def journal(data_dir: str) -> tuple[InventorySimulator, list[dict]]:
    """Apply deliveries, overrides and baskets in arrival order, recording each resulting level."""
    simulator = InventorySimulator(read_rows(data_dir, "store_stock"))
    entries = []
    deliveries = [
        row
        for row in read_rows(data_dir, "order_messages")
        if row["kind"] == "delivery" and row["ts"] >= STOCK_COUNTED_AT
    ]
    events = [(row["ts"], "delivery", row["seq"], row) for row in deliveries]
    events += [
        (r["ts"], "override", r["seq"], r)
        for r in read_rows(data_dir, "stock_overrides")
    ]
    events += [
        (row["received_at"], "sale", row["seq"], row)
        for row in read_till_baskets(data_dir)
    ]
    for _, kind, seq, row in sorted(events):
        old_levels = {key: item["stock_level"] for key, item in simulator.items.items()}
        store, failure = row["retail_id"], None
        if kind == "sale":
            simulator.sell(row)
            lines = row["shopping_list"] if simulator.baskets[-1]["accepted"] else []
            keys = {(store, line["upc"]) for line in lines}
        elif kind == "override":
            keys = [
                k
                for k in simulator.items
                if store in (None, k[0]) and row["upc"] in (None, k[1])
            ]
            override_level = 100 if row["quantity"] is None else row["quantity"]
            for key in keys:
                simulator.count(key, override_level, row["ts"])
        else:
            keys = [(store, row["upc"])]
            if keys[0] in simulator.items and row["quantity"]:
                simulator.deliver(row)
            else:
                failure = "bad_quantity" if keys[0] in simulator.items else "unlisted"
        for key in keys:
            level = None if failure else simulator.items[key]["stock_level"]
            entries.append(
                {
                    "kind": kind,
                    "seq": seq,
                    "retail_id": key[0],
                    "upc": key[1],
                    "failure": failure,
                }
                | {
                    "stock_level": level,
                    "change_units": None if failure else level - old_levels[key],
                }
            )
    return simulator, entries


def simulate_nightly_cycle(
    data_dir: str, clock: str = "ts", accepts=lambda order: True
):
    """Simulate sales with nightly deliveries; return the simulator and a row per store and day."""
    simulator = InventorySimulator(
        [row | {"in_restock": False} for row in read_rows(data_dir, "store_stock")]
    )
    warehouse_upcs = {row["upc"] for row in read_rows(data_dir, "warehouse_stock")}
    baskets = sorted(
        (row for row in read_till_baskets(data_dir) if row[clock]),
        key=lambda row: (row["retail_id"], row[clock], row["seq"]),
    )
    report = []
    for (store, day), daily_baskets in groupby(
        baskets, lambda row: (row["retail_id"], row[clock].date())
    ):
        basket_offset, order_offset = len(simulator.baskets), len(simulator.orders)
        for basket in daily_baskets:
            simulator.sell(basket)
        shipped = [
            o
            for o in simulator.orders[order_offset:]
            if o["upc"] in warehouse_upcs and accepts(o)
        ]
        for order in shipped:
            simulator.deliver(order)
        well_formed_baskets = [
            row for row in simulator.baskets[basket_offset:] if row["well_formed"]
        ]
        levels = (
            item["stock_level"]
            for key, item in simulator.items.items()
            if key[0] == store
        )
        report.append(
            {
                "retail_id": store,
                "business_day": day,
                "accepted": sum(row["accepted"] for row in well_formed_baskets),
                "rejected": sum(not row["accepted"] for row in well_formed_baskets),
                "orders_raised": len(simulator.orders) - order_offset,
                "sold_units": sum(row["units"] for row in well_formed_baskets),
                "delivered_units": sum(order["quantity"] for order in shipped),
                "closing_units": sum(levels),
            }
        )
    return simulator, report


def backtest(
    demand: dict, days: list, order_quantity: int, lead_time: int, rop: float
) -> dict:
    """Backtest a reorder point for one item against its daily ``demand``."""
    level = order_quantity
    due_day = None
    metrics = Counter(sold_units=0, lost_units=0, orders_placed=0)
    levels = []
    for day in days:
        if due_day is not None and due_day <= day.toordinal():
            level, due_day = level + order_quantity, None
        sold = min(level, demand.get(day, 0))
        level -= sold
        metrics.update(sold_units=sold, lost_units=demand.get(day, 0) - sold)
        if due_day is None and level < rop:
            due_day = day.toordinal() + max(lead_time, 1)
            metrics.update(orders_placed=1)
        levels.append(level)
    return {**metrics, "mean_stock": sum(levels) / len(levels) if levels else None}


def simulate_two_echelon(
    warehouse_policy: dict | None, store_policies: list[dict], demand: dict, days: list
) -> Counter:
    """Simulate one product's daily inventory across its stores and their supplying warehouse.

    Every location starts halfway through a replenishment cycle. A store has at most one open order,
    which is backordered until the warehouse can ship it in full. Without a ``warehouse_policy``,
    orders ship immediately.
    """
    policy_by_store = {policy["retail_id"]: policy for policy in store_policies}
    levels = {
        store: p["rop"] + p["order_quantity"] // 2
        for store, p in policy_by_store.items()
    }
    warehouse_level = (
        warehouse_policy["rop"] + warehouse_policy["order_quantity"] // 2
        if warehouse_policy
        else float("inf")
    )
    inbound_units = Counter()
    backorders = []
    due_days = {}
    metrics = Counter()
    for day_index, day in enumerate(days):
        warehouse_level += inbound_units.pop(day_index, 0)
        for store, policy in policy_by_store.items():
            if due_days.get(store) == day_index:
                levels[store] += policy["order_quantity"]
                del due_days[store]
            requested = demand.get((store, day), 0)
            metrics.update(wanted=requested, sold=min(requested, levels[store]))
            levels[store] = max(levels[store] - requested, 0)
            if (
                levels[store] < policy["rop"]
                and store not in due_days
                and store not in backorders
            ):
                backorders.append(store)
        while (
            backorders
            and warehouse_level >= policy_by_store[backorders[0]]["order_quantity"]
        ):
            store = backorders.pop(0)
            warehouse_level -= policy_by_store[store]["order_quantity"]
            due_days[store] = day_index + policy_by_store[store]["transit_days"]
        backordered_units = sum(
            policy_by_store[store]["order_quantity"] for store in backorders
        )
        while (
            warehouse_policy
            and warehouse_level + inbound_units.total() - backordered_units
            < warehouse_policy["rop"]
        ):
            inbound_units[
                day_index + max(int(warehouse_policy["lead_days"]), 1)
            ] += warehouse_policy["order_quantity"]
    return metrics
