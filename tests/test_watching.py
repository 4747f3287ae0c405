"""Quality drift, delivery risk and contacts entered twice; all rows are made up."""

from __future__ import annotations

import random

import pytest
from marketlens.operators.linking import linked_groups, same_person
from marketlens.plans import drift
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PAYMENTS

CONTACTS = "customer_id string, name string, email string, city string, note string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def persons_by_comparing_all(rows) -> dict[str, str]:
    plain = [(r[0], *[v if v is None else v.strip().lower() for v in r[1:4]]) for r in rows]
    person = {r[0]: r[0] for r in plain}
    links = [(a[0], b[0]) for a in plain for b in plain
             if None not in (*a, *b) and a[2] and b[2] and a[3] == b[3]
             and edits(a[1], b[1]) + edits(a[2], b[2]) <= 2]
    for _ in rows:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    return person


@pytest.mark.parametrize("crowd", [50, 1])
def test_persons_are_those_that_comparing_all_pairs_finds(spark, crowd):
    draw = random.Random(3)
    def texts(n: int) -> str:
        return "".join(draw.choice("aé😀") for _ in range(n))

    rows = [(f"c{i:03}", texts(draw.randint(0, 4)), texts(draw.randint(0, 5)),
             draw.choice(["x", " X "]), "n") for i in range(90)]
    rows += [("d1", None, "mail", "x", ""), ("d2", None, "mail", "x", ""), ("d3", "ana", None, "x", ""),
             ("d4", "ana", " ", "x", ""), ("d5", "ana", "ana", None, ""), rows[0], rows[0]]
    found = same_person(spark.createDataFrame(rows, CONTACTS), crowd).collect()
    expected = persons_by_comparing_all(rows)
    assert {r.customer_id: r.person_id for r in found} == expected
    assert len(found) == len(expected)
    sizes = list(expected.values())
    assert all(r.entries == sizes.count(r.person_id) for r in found)


def test_no_contacts_give_no_persons(spark):
    assert same_person(spark.createDataFrame([], CONTACTS)).isEmpty()


def test_a_long_chain_is_one_group(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [(f"{a:03}", f"{b:03}") for a, b in zip(order, order[1:])]
    groups = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(groups) == 200 and {g["first"] for g in groups} == {"000"}


def _load(spark, month: str, states: list[str | None]) -> dict:
    ids = [f"{month}-{i}" for i in range(len(states))]
    orders = [(i, i, "shipped", f"{month}-02 10:00:00", None, None, None, "junk") for i in ids]
    return {"customers": spark.createDataFrame([(i, i, "1", "rio", s) for i, s in zip(ids, states)],
                                               CUSTOMERS),
            "orders": spark.createDataFrame(orders, ORDERS),
            "items": spark.createDataFrame([], ITEMS), "payments": spark.createDataFrame([], PAYMENTS)}


def test_a_column_that_got_worse_is_named_in_its_load(spark, scratch):
    def judged():
        rows = drift.judge_recorded(spark, scratch).collect()
        return {(r.load, r.column_name): (r.rows, r.bad, r.earlier_share, r.worse) for r in rows}

    good = ["RJ"] * 20
    drift.record_loads(_load(spark, "2018-01", good), scratch)
    # One missing state of 20 is just the tolerance; two are more.
    drift.record_loads(_load(spark, "2018-02", [None, *good[1:]]), scratch)
    assert judged()["2018-02", "customer_state"] == (20, 1, 0.0, False)
    drift.record_loads(_load(spark, "2018-02", [None, None, *good[2:]]), scratch)
    found = judged()
    assert found["2018-02", "customer_state"] == (20, 2, 0.0, True)
    assert {key for key, value in found.items() if value[3]} == {("2018-02", "customer_state")}
    assert found["2018-01", "order_estimated_delivery_date"] == (20, 20, None, False)
