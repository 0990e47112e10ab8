from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockloop.functions import baskets, labels, text, times
from stockloop.operators.messages import decode_messages, route_topics
from tests.building import sale, table
from tests.comparing import collect_sorted_tuples


def apply_to_values(spark, column_fn, values):
    df = table(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_price_per_kg_parses_unit_price_labels(spark):
    expected = {
        "Euro 2,40 / kg ": Decimal("2.4"),
        "Euro 1,10 / l": Decimal("1.1"),
        "Euro 0,02 / g": Decimal("20"),
        "Euro 0,005 / ml": Decimal("5"),
        "Euro 1,25 / hg": Decimal("12.5"),
        "Euro 1,25 / gr drained": Decimal("1.25"),
        "Euro 0,00 / kg": Decimal("0"),
        "Euro 0,00005 / kg": Decimal("0.0001"),
        "Euro 0,0000499999999999999999 / kg": Decimal("0"),
        "Euro 3,00 / pz": None,
        "Euro 3 / kg": None,
        "Euro 1.200,00 / kg": None,
        "da Euro 2,40 / kg": None,
        "offer\nEuro 2,40 / kg": None,
        None: None,
    }
    assert apply_to_values(spark, labels.price_per_kg, expected) == expected


def test_strip_space_handles_unicode_and_preserves_inner_whitespace(spark):
    inner = "a" + " " * 100_000 + "b"
    expected = {"\xa0\t a b \r\n": "a b", " \n": "", f" {inner} ": inner, None: None}
    assert apply_to_values(spark, text.strip_space, expected) == expected


def test_file_stem(spark):
    expected = {
        "a.b/dry goods.har": "dry goods",
        "x/a.b.har": "a.b",
        "a.b/plain": "plain",
    }
    assert apply_to_values(spark, text.file_stem, expected) == expected


def test_time_functions_ignore_session_time_zone_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Rome"})
    before_gap = datetime(2024, 3, 31, 1)
    in_gap = datetime(2024, 3, 31, 2, 30, 0, 1200)
    result = table(
        spark, "a timestamp_ntz, b timestamp_ntz", [(before_gap, in_gap)]
    ).select(
        times.format_iso("a"),
        times.format_iso("b"),
        times.parse_iso(times.format_iso("b")),
        times.micros_between("a", "b"),
    )
    iso_strings = ("2024-03-31T01:00:00", "2024-03-31T02:30:00.001200")
    assert collect_sorted_tuples(result) == [(*iso_strings, in_gap, 5400001200)]


def test_basket_total_is_exact(spark):
    log = [
        sale(0),
        sale(1, *[("A", 1, "0.10")] * 3, ("B", -1, "0.01")),
        sale(2, ("A", None)),
    ]
    total_col = baskets.basket_total("shopping_list")
    totals = table(spark, "transaction_log", log).select("seq", total_col)
    assert collect_sorted_tuples(totals) == [(0, 0), (1, Decimal("0.29")), (2, None)]


def test_route_topics(spark):
    expected = [
        ("Town.s", "till", "Town", "s"),
        ("a.b.validtxns", "valid", "a", "b"),
        ("a.b.validtxns\n", "other", None, None),
        ("a.validtxns", "till", "a", "validtxns"),
        ("b..validtxns", "other", None, None),
        ("b.c.validtxns.retry", "other", None, None),
    ]
    feed = table(spark, "topic string", [row[:1] for row in expected])
    assert collect_sorted_tuples(route_topics(feed)) == expected


def test_decode_messages_validates_payloads(spark):
    def payload(date='"2024-02-29T23:59:59"', lines="[]", extra_fields=""):
        return (
            f'{{"txn_id": "t", "date": {date}, "shopping_list": {lines}{extra_fields}}}'
        )

    valid = [
        payload(),
        f" \n{payload()}\n",
        payload(date='"2024-02-29T23:59:59.5"'),
        payload(lines='[{}, {"price": 1e2, "quantity": -0, "other": [1]}]'),
        payload(extra_fields=', "total_cost": null, "corrupt": "no", "closed": false'),
        payload(extra_fields=', "total_cost": 1e99'),
    ]
    # Synthetic input: each payload is intentionally malformed.
    invalid = [
        *(
            None,
            "",
            "null",
            "7",
            payload()[:-1],
            f"[{payload()}]",
            payload().replace('"', "'"),
        ),
        *(payload() + suffix for suffix in (" x", "]}", payload(), "," + payload())),
        *(
            payload(date=f'"{date}"')
            for date in (
                "2023-02-29T10:00:00",
                "2024-02-29T24:00:00",
                "2024-02-29T10:00:60",
                "2024-02-29T10:00",
                "2024-02-29T10:00:00Z",
                "2024-02-29T10:00:00.",
                "2024-02-29T10:00:00.1234567",
                "2024-02-29T10:00:00\\n",
                "0000-01-01T00:00:00",
            )
        ),
        *(
            payload(lines=lines)
            for lines in ("{}", '""', "[1]", "[null]", "[[]]", "[{},]")
        ),
        *(
            payload(lines=f'[{{"quantity": {n}}}]')
            for n in ("1.0", "1e2", '"2"', "true", "01")
        ),
        *(
            payload(lines=f'[{{"price": {n}}}]')
            for n in ('"1.5"', "NaN", '"NaN"', '""', "[]")
        ),
        payload(extra_fields=', "total_cost": "12,40"'),
    ]
    feed = table(
        spark,
        "broker_messages",
        [{"topic": "a.b", "payload": p} for p in valid + invalid],
    )
    validity_by_payload = dict(
        collect_sorted_tuples(decode_messages(feed), "payload", "well_formed")
    )
    assert validity_by_payload == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )
