"""Synthetic test data for a small retail chain, with frequent edge cases and invalid records.

Values are drawn from short lists, so ties, duplicates and boundary values are common. Keys are
skewed: one store, customer, product and order each account for about a third of the relevant rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

STORES = ["s0", "s1", "s10", "s2", "S2", "s3", "s4", "negozio è"]
CITIES = ["velmora", "Velmora", "VELMORA", "torba", "älv", " velmora"]
UPCS = ["0-000000000001", "1-7", "10-3", "2-9", "3-x", "é", "🌱", "Z", "z", ""]
CLIENTS = [f"c{number}" for number in range(25)] + ["C1", ""]
CATEGORIES = ["deli", "Deli", "dry goods", "fish", "reversed", "unbanded"]
TEXTS = ["tea", "Tea", "tea ", 'a "quoted"\\ line\n', "crème 🌱", "", None]
PRICES = [
    Decimal(price) for price in ("1.50", "1.50", "2.00", "0.00", "0.01", "-1.00")
] + [None]
MINUTES_OF_DAY = [
    0,
    479.999,
    480,
    486,
    510,
    540,
    540.001,
    600,
    750.5,
    1199.999,
    1200,
    1425,
    1439.99999,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "transaction_log": generator.log(),
        "broker_messages": [
            generator.message(seq) for seq in generator.sample(range(900), 450)
        ],
        "order_messages": [
            generator.order(seq) for seq in generator.sample(range(900), 500)
        ],
        "store_stock": [
            {"retail_id": store, **generator.item(upc)}
            for store in STORES[:-1]
            for upc in UPCS
            if generator.random() < 0.9
        ],
        "warehouse_stock": [
            generator.item(upc, scale=generator.choice([1, 20])) for upc in UPCS[:-2]
        ],
        "stock_overrides": [generator.override(seq) for seq in range(25)],
        "products": [
            {"upc": upc, "product_id": str(index), **generator.product()}
            for index, upc in enumerate(UPCS[:-1] + [f"{n}-5" for n in range(20, 45)])
        ],
        "category_bands": [
            {"category": category, "lo": lo, "hi": hi}
            for category, lo, hi in [
                ("deli", 1, 3),
                ("dry goods", 7, 7),
                ("fish", 0, 2**31 - 1),
                ("reversed", 9, 2),
                ("unused", 1, 2),
            ]
        ],
        "stores": [generator.store(store) for store in STORES[:-2] + ["new1", "new2"]],
        "shoppers": [generator.shopper(client) for client in CLIENTS[:-4]],
        "shop_captures": [generator.capture(index) for index in range(14)],
        "store_pages": generator.pages(),
        **generator.order_system(),
    }


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 0.3 else self.choice(values)

    def rarely(self, edge_cases: list, default: object, chance: float = 0.05) -> object:
        return self.choice(edge_cases) if self.random() < chance else default

    def moment(self, start: datetime, days: int) -> datetime:
        day = self.choice([day for day in range(days) if day % 11 != 5])
        return start + timedelta(days=day, minutes=self.choice(MINUTES_OF_DAY))

    def delay(self) -> timedelta:
        seconds = [-3600, -61, -60, 60, 60.000001, 86400, 86400.000001, 300000]
        return timedelta(seconds=self.rarely(seconds, 0, chance=0.4))

    def lines(self) -> list[dict]:
        return [
            {
                "upc": self.rarely([None, "unknown"], self.skewed(UPCS), chance=0.03),
                "description": self.skewed(TEXTS),
                "price": self.choice(PRICES),
                "quantity": self.rarely([None, 0, -1, -9], self.choice([1, 1, 2, 3])),
            }
            for _ in range(self.choice([0, 1, 1, 2, 2, 3, 4, 9]))
        ]

    def log(self) -> list[dict]:
        rows = []
        for seq in self.sample(range(2000), 700):
            ts = self.moment(datetime(2024, 1, 1), 38)
            row = {
                "txn_id": f"t{self.rarely([0], self.randrange(1500))}",
                "ts": self.rarely([None], ts),
                "client_id": self.rarely([None], self.skewed(CLIENTS), chance=0.1),
                "city": self.choice(CITIES),
                "retail_id": self.skewed(STORES),
                "shopping_list": self.lines() + self.rarely([[None]], []),
                "total_cost": self.choice(PRICES + [Decimal("3.00"), Decimal("4.50")]),
                "seq": seq,
                "logged_at": ts + self.delay(),
            }
            rows += [row] * self.rarely([2, 3], 1)
        return self.sample(rows, len(rows))

    def message(self, seq: int) -> dict:
        ts = self.moment(datetime(2024, 2, 15), 3)
        sale = {
            "txn_id": f"t{self.rarely([0], self.randrange(1400, 1700))}",
            "date": ts.isoformat(),
            "client_id": self.rarely([None], self.skewed(CLIENTS)),
            "shopping_list": self.lines(),
            "total_cost": self.choice(PRICES),
        }
        corruptions = [
            {"txn_id": None},
            {"date": "2024-02-30T10:00:00"},
            {"date": "2024-02-15 10:00:00"},
            {"total_cost": "1.5"},
            {"shopping_list": None},
            {"shopping_list": [None]},
            {"shopping_list": [{"upc": "Z", "quantity": 1.5}]},
            {"till": {"lane": 4}},
        ]
        payload = json.dumps(
            sale | self.rarely(corruptions, {}, chance=0.08), default=float
        )
        till_topic = f"{self.choice(CITIES)}.{self.skewed(STORES)}"
        topic = self.choice([till_topic, till_topic, f"{till_topic}.validtxns"])
        return {
            "seq": seq,
            "topic": self.rarely(
                ["stray", f".{till_topic}", f"{till_topic}.retry", "a."], topic
            ),
            "payload": self.rarely(
                [None, "", "ping", payload[:-3], f"[{payload}]", payload + "x"], payload
            ),
            "received_at": ts + self.delay(),
        }

    def order(self, seq: int) -> dict:
        order_number = self.skewed(list(range(170)))
        order_rng = _EdgeCaseGenerator(order_number)
        opened_at = datetime(2024, 2, 14) - timedelta(
            days=max(order_number % 30 - 11, 0)
        )
        return {
            "seq": seq,
            "kind": self.rarely(
                ["note"], self.choice(["request", "delivery"]), chance=0.02
            ),
            "ts": self.moment(opened_at, 5),
            "order_id": f"o{order_number}",
            "retail_id": self.rarely(STORES, order_rng.skewed(STORES)),
            "upc": self.rarely([None, "unknown"], order_rng.skewed(UPCS)),
            "quantity": self.rarely(
                [None, 0, -4, -40], order_rng.choice([5, 5, 8, 21]), chance=0.15
            ),
        }

    def product(self) -> dict:
        return {
            "description": self.choice(TEXTS),
            "category": self.choice(CATEGORIES),
            "price": self.choice(PRICES),
            "qty": self.choice(["1 kg", None]),
            "price_per_kg": Decimal("2.4000"),
        }

    def item(self, upc: str, scale: int = 1) -> dict:
        return {
            "upc": upc,
            **self.product(),
            "stock_level": self.choice([-2, 0, 3, 5, 6, 12, 12, 30, 60]) * scale,
            "reorder_quantity": self.rarely(
                [0, -3], self.choice([2, 4, 10, 11]), chance=0.1
            ),
            "rop": self.choice([-1.0, 0.0, 1.5, 5.0, 5.0, 5.5, 20.0]) * scale,
            "in_restock": self.random() < 0.3,
            "lead_time": self.choice([-1, 0, 1, 1, 2, 5]),
        }

    def override(self, seq: int) -> dict:
        return {
            "seq": seq,
            "ts": datetime(2024, 2, self.choice([15, 16, 17])),
            "retail_id": self.rarely([None], self.choice(STORES), chance=0.25),
            "upc": self.rarely([None, None, "unknown"], self.choice(UPCS), chance=0.35),
            "quantity": self.choice([None, -1, 0, 7, 8]),
        }

    def store(self, retail_id: str) -> dict:
        details = {
            name: self.choice(TEXTS) for name in ("store_name", "address", "phone")
        }
        return {"retail_id": retail_id, "city": self.choice(CITIES[:4]), **details}

    def shopper(self, client_id: str) -> dict:
        loyalty_card = self.choice(
            ["True", "False", " TRUE ", "false ", "\ttrue", "yes", "", None]
        )
        names = {name: self.choice(TEXTS) for name in ("first_name", "surname")}
        return {"client_id": client_id, **names, "loyalty_card": loyalty_card}

    def capture(self, index: int) -> dict:
        labels = [
            "2,40 / kg ",
            "1,10 / l",
            "0,02 / g",
            "0,00000005 / ml",
            "1,250005 / hg",
        ]
        labels += ["0,00004 / kg", "3,00 / pz", "3 / kg", "1.200,00 / kg", "2,40 / KG"]

        def make_entity() -> dict:
            fields = {
                "id": self.choice([*range(60), 2**40]),
                "description": self.choice(
                    ["tea", "\xa0tea\t", " crème  brûlée\r\n", " "]
                ),
                "label": self.rarely(["da "], "") + "Euro " + self.skewed(labels),
                "price": self.choice([1.5, 2, 2.675, 0.125]),
                "unitValue": "1",
                "unitText": "kg",
            }
            return {
                name: value for name, value in fields.items() if self.random() > 0.05
            }

        def make_response() -> dict:
            text = json.dumps(
                {"entities": [make_entity() for _ in range(self.randrange(12))]}
            )
            text = self.rarely(
                [None, "<html>", text[:-2], '{"error": 1}'], text, chance=0.2
            )
            return {"response": {"content": {"text": text}}}

        body = json.dumps(
            {"log": {"entries": [make_response() for _ in range(index % 5)]}}, indent=1
        )
        name = self.choice(["deli", "dry goods", "a.b"])
        path = f"crawl.{index}/{name}.har"
        return {"file_path": path, "body": body[:-9] if index == 8 else body}

    def pages(self) -> list[dict]:
        def make_store_block(line_ending: str) -> str:
            parts = [
                self.choice(
                    [" Caffè &amp; Co </strong><br />", "</strong>", "Outlet</strong>"]
                ),
                '[ <a href="#">Mappa</a> ]<br />',
                self.choice(
                    ["  Long Row 1 <br /> Yard\t<br />", "No break", " <br />"]
                ),
                self.choice(["Telefono: 000 111 222 <br />", "Telefono: n/a"]),
            ]
            return "<strong>" + "".join(
                part + line_ending for part in parts if self.random() > 0.15
            )

        slugs = ["velmora", "Nord", "nord", "città-alta", "empty", "unsaved"]
        links = "".join(
            f'<a href="outlet-{slug}.htm">x</a> ' for slug in slugs + slugs[:2]
        )
        pages = {
            "index-0.htm": f'<strong>Cities</strong>{links}\n<a href="outlet-.htm">',
            "outlet-empty.htm": '<a href="outlet-unlinked.htm">',
        }
        for slug in ("velmora", "nord", "città-alta", "unlinked"):
            line_ending = "\r\n" if slug == "nord" else "\n"
            pages[f"outlet-{slug}.htm"] = "<h1>" + "".join(
                make_store_block(line_ending) for _ in range(25)
            )
        return [
            {"file_name": name, "body": html.encode("latin-1")}
            for name, html in pages.items()
        ]

    def order_system(self) -> dict[str, list[dict]]:
        invalid_numbers = [None, float("nan"), float("inf")]
        return {
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": self.choice([None, 1, 20]),
                    "o_orderdate": self.choice([None, datetime(1999, 1, 2)]),
                }
                for key in range(30)
            ],
            "lineitem": [
                {
                    "l_orderkey": self.skewed(list(range(5, 35))),
                    "l_partkey": self.choice([None, *range(14)]),
                    "l_linenumber": self.choice([None, 1, 2, 10]),
                    "l_quantity": self.rarely(
                        invalid_numbers, self.choice([1.0, 2.9, -1.5]), chance=0.15
                    ),
                }
                for _ in range(150)
            ],
            "part": [
                {"p_partkey": key, "p_name": self.choice(TEXTS), "p_retailprice": price}
                for key, price in enumerate(
                    invalid_numbers + [2.675, 1.005, 0.125] + [9.99] * 6
                )
            ],
        }
