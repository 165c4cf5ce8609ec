"""Cleaning, feed typing, constraint checks, loads and streams against
reference SQL, plus a batch-by-batch replay of the customer load."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

import pytest

from comparing import assert_same_rows, compare_with_sql, duck
from tillroll.plans import loading
from tillroll.plans import loading_sql as sql

CASES = [
    ("standardize_customers", sql.STANDARDIZE_CUSTOMERS_SQL),
    ("fill_nulls", sql.FILL_NULLS_SQL),
    ("drop_duplicated_keys", sql.DROP_DUPLICATED_KEYS_SQL),
    ("drop_invalid_orders", sql.DROP_INVALID_ORDERS_SQL),
    ("repair_prices", sql.REPAIR_PRICES_SQL),
    ("clamp_future_dates", sql.CLAMP_FUTURE_DATES_SQL),
    ("cascade_delete_customers", sql.CASCADE_DELETE_CUSTOMERS_SQL),
    ("truncate_customers", sql.TRUNCATE_CUSTOMERS_SQL),
    ("append_order_rows", sql.APPEND_ORDER_ROWS_SQL),
    ("conform_order_feed", sql.CONFORM_ORDER_FEED_SQL),
    ("enforce_customer_constraints", sql.ENFORCE_CUSTOMER_CONSTRAINTS_SQL),
    ("enforce_order_constraints", sql.ENFORCE_ORDER_CONSTRAINTS_SQL),
    ("load_product_batches", sql.LOAD_PRODUCT_BATCHES_SQL),
    ("load_order_batches", sql.LOAD_ORDER_BATCHES_SQL),
    ("incremental_daily_refresh", sql.INCREMENTAL_DAILY_REFRESH_SQL),
    ("verify_load", sql.VERIFY_LOAD_SQL),
    ("export_tables_csv", sql.EXPORT_TABLES_CSV_SQL),
    ("snapshot_current_tables", sql.SNAPSHOT_CURRENT_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(getattr(loading, name)(spark, data_dir), data_dir, query)


# --- customer load replayed batch by batch ----------------------------------------------------

INT = re.compile(r"^ *[+-]?[0-9]+ *$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
LIMITS = {"first_name": 100, "last_name": 100, "city": 100, "state": 100, "email": 255, "phone": 20,
          "pincode": 10, "gender": 20}
DATA = ("first_name", "last_name", "email", "phone", "city", "state", "pincode", "registration_date", "age",
        "gender")


def _int(text):
    return int(text.strip()) if text is not None and INT.match(text) else None


def _day(text):
    if text is None or not DAY.match(text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def _line_ok(line) -> bool:
    for col, value in (("customer_id", _int(line["customer_id"])), ("age", _int(line["age"])),
                       ("registration_date", _day(line["registration_date"]))):
        if line[col] is not None and value is None:
            return False
    if any(line[c] is None for c in ("customer_id", "first_name", "last_name", "email")):
        return False
    age = _int(line["age"])
    if age is not None and not 18 <= age <= 120:
        return False
    return all(line[c] is None or len(line[c]) <= n for c, n in LIMITS.items())


def replay_customer_load(folder: str, as_of: datetime) -> dict:
    """The load done the slow way: one batch at a time, in plain Python."""
    con = duck(folder)
    stored = con.execute("SELECT * FROM shoppers").fetchdf().to_dict("records")
    state = {}
    for row in stored:
        key = row["customer_id"]
        old = state.get(key)
        if old is None or (row["updated_at"], row["created_at"]) > (old["updated_at"], old["created_at"]):
            state[key] = row
    feed = con.execute("SELECT DISTINCT * FROM shopper_feed ORDER BY batch_id, line_no").fetchdf()
    feed = feed.astype(object).where(feed.notna(), None).to_dict("records")
    for batch in sorted({line["batch_id"] for line in feed}):
        lines = [line for line in feed if line["batch_id"] == batch]
        if not all(_line_ok(line) for line in lines):
            continue
        winners = {}
        for line in sorted(lines, key=lambda x: x["line_no"]):
            winners[_int(line["customer_id"])] = line
        after = {k: v["email"] for k, v in state.items()}
        after.update({k: v["email"] for k, v in winners.items()})
        holders = {}
        for key, email in after.items():
            if email is not None:
                holders.setdefault(email, set()).add(key)
        if any(holders.get(line["email"], set()) - {_int(line["customer_id"])} for line in lines):
            continue
        for key, line in winners.items():
            old = state.get(key)
            new = {"customer_id": key, **{c: line[c] for c in DATA}}
            new["age"] = _int(line["age"])
            new["registration_date"] = _day(line["registration_date"])
            new["created_at"] = old["created_at"] if old else as_of
            new["updated_at"] = old["updated_at"] if old else as_of
            state[key] = new
    return state


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_load_matches_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    as_of = datetime(2024, 6, 30)
    expected = replay_customer_load(data_dir, as_of)
    got = {r.customer_id: r.asDict() for r in loading.load_customer_batches(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col in ("email", "first_name", "city", "age", "registration_date"):
            want = row[col]
            want = None if want != want else want      # NaN from pandas means missing
            if hasattr(want, "date") and col == "registration_date":
                want = want.date()
            assert got[key][col] == want, (key, col, got[key][col], want)


def test_email_rule_depends_on_earlier_batches(spark):
    from tillroll.operators.merge import load_customers
    from tillroll.schemas import CUSTOMERS, FEED_SCHEMAS

    # customers and feed lines made up for this test
    t0 = datetime(2024, 1, 1)
    stored = spark.createDataFrame(
        [(1, "Ann", "A", "e@x.example", None, None, None, None, None, 30, None, t0, t0),
         (2, "Bo", "B", "b@x.example", None, None, None, None, None, 30, None, t0, t0)], CUSTOMERS.schema)

    def line(batch, no, cid, email):
        return (batch, no, cid, "N", "M", email, None, None, None, None, None, "40", None)

    feed = spark.createDataFrame([
        line(1, 1, "1", "f@x.example"),      # Ann moves off e
        line(2, 1, "2", "e@x.example"),      # Bo takes e: free only because batch 1 ran
        line(3, 1, "3", "e@x.example"),      # a new customer wants e: Bo holds it
        line(3, 2, "4", "g@x.example"),
        line(4, 1, "5", "h@x.example"),      # no contested email at all
    ], FEED_SCHEMAS["shopper_feed"])
    result = load_customers(stored, feed, datetime(2024, 6, 30))
    emails = {r.customer_id: r.email for r in result.table.collect()}
    assert emails == {1: "f@x.example", 2: "e@x.example", 5: "h@x.example"}
    assert [r.batch_id for r in result.rejected.collect()] == [3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_load_matches_its_parts(spark, request, folder, tmp_path):
    from tillroll.schemas import PRODUCTS
    from tillroll.sources.files import current_folders, load_table

    data_dir = request.getfixturevalue(folder)
    out = str(tmp_path / "load")
    stats = {r.table_name: r for r in loading.load_all(spark, data_dir, out).collect()}

    customers = {r.customer_id: r.email for r in load_table(spark, out, "customers").collect()}
    replayed = replay_customer_load(data_dir, datetime(2024, 6, 30))
    assert customers == {k: (None if v["email"] != v["email"] else v["email"]) for k, v in replayed.items()}

    con = duck(data_dir)
    assert_same_rows(load_table(spark, out, PRODUCTS.name).collect(),
                     con.execute(sql.LOAD_PRODUCT_BATCHES_SQL).fetchall())
    # orders are checked against the merged customers and products
    for name, table in (("shoppers", "customers"), ("merchandise", "products")):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{current_folders(spark, out, table)[0]}/*.parquet')")
    assert_same_rows(load_table(spark, out, "orders").collect(), con.execute(sql.LOAD_ORDER_BATCHES_SQL).fetchall())
    for name, row in stats.items():
        assert row.rows_added == row.rows_after - row.rows_before
        assert row.rows_after == load_table(spark, out, name).count()


def test_many_batches_match_a_replay_in_order(spark):
    """Made-up batches that hand emails around; independent ones are decided together."""
    from tillroll.operators.merge import _waves, load_customers
    from tillroll.schemas import CUSTOMERS, FEED_SCHEMAS

    rng, t0 = random.Random(11), datetime(2024, 1, 1)
    state = {cid: f"e{cid}@x.example" for cid in range(1, 31)}
    stored = spark.createDataFrame([(cid, "N", "M", email, *[None] * 5, 30, None, t0, t0) for cid, email in state.items()],
                                   CUSTOMERS.schema)
    lines = [(batch, no, rng.randint(1, 60), f"e{rng.randint(1, 60)}@x.example")
             for batch in range(1, 41) for no in range(1, rng.randint(2, 3))]
    feed = spark.createDataFrame([(batch, no, str(cid), "N", "M", email, *[None] * 5, "40", None)
                                  for batch, no, cid, email in lines], FEED_SCHEMAS["shopper_feed"])
    rejected = []
    for batch in range(1, 41):
        own = [(cid, email) for b, _, cid, email in lines if b == batch]
        after = state | dict(own)
        if any(email == held and cid != holder for cid, email in own for holder, held in after.items()):
            rejected.append(batch)
        else:
            state = after
    result = load_customers(stored, feed, datetime(2024, 6, 30))
    assert {r.customer_id: r.email for r in result.table.collect()} == state
    assert sorted(r.batch_id for r in result.rejected.collect()) == rejected
    typed = spark.createDataFrame(lines, "batch_id int, line_no long, customer_id long, email string")
    waves = _waves(typed, stored.select("customer_id", "email"))
    assert sorted(b for wave in waves for b in wave) == list(range(1, 41)) and len(waves) < 40
