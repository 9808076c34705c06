from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.streaming import film_revenue, payments_revenue, rentals_upsert

T0 = dt.datetime(2024, 1, 1)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


RENTAL_ARROW = pa.schema([
    ("rental_id", pa.int64()), ("rental_date", pa.timestamp("us")), ("inventory_id", pa.int64()),
    ("customer_id", pa.int64()), ("return_date", pa.timestamp("us")), ("staff_id", pa.int32()),
    ("last_update", pa.timestamp("us")),
])


def _version(rid, day, returned):
    ret = T0 + dt.timedelta(days=3) if returned else None
    return (rid, T0, rid * 10, 1, ret, 1, T0 + dt.timedelta(days=day))


def _drop(folder, name, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
    table = pa.table({n: list(c) for n, c in zip(schema.names, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


DROPS = [
    [_version(1, 0, False), _version(2, 0, False)],
    [_version(1, 5, True), _version(2, 0, False)],          # 2 repeated
    [_version(3, 1, False), _version(1, 2, False)],          # 1: an older version arrives late
    [_version(3, 4, True), _version(4, 9, True)],
]
EXPECTED = {(1, T0 + dt.timedelta(days=3)), (2, None), (3, T0 + dt.timedelta(days=3)),
            (4, T0 + dt.timedelta(days=3))}


def test_upsert_survives_restart_and_late_versions(spark):
    root = _scratch()
    src = os.path.join(root, "src")
    os.makedirs(src)
    for i, rows in enumerate(DROPS[:2]):
        _drop(src, f"part-{i}.parquet", rows, RENTAL_ARROW)
    args = (spark, src, f"{root}/target", f"{root}/ckpt")
    rentals_upsert.start(*args, max_files_per_trigger=1, compact_every=2).awaitTermination()
    # stopped after the first drops; more files arrive, then the job restarts
    for i, rows in enumerate(DROPS[2:], start=2):
        _drop(src, f"part-{i}.parquet", rows, RENTAL_ARROW)
    rentals_upsert.start(*args, max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = {(r.rental_id, r.return_date) for r in rentals_upsert.current_state(spark, f"{root}/target").collect()}
    assert got == EXPECTED


def test_upsert_same_for_any_batch_size(spark):
    root = _scratch()
    src = os.path.join(root, "src")
    os.makedirs(src)
    for i, rows in enumerate(DROPS):
        _drop(src, f"part-{i}.parquet", rows, RENTAL_ARROW)
    rentals_upsert.start(spark, src, f"{root}/t", f"{root}/c").awaitTermination()
    got = {(r.rental_id, r.return_date) for r in rentals_upsert.current_state(spark, f"{root}/t").collect()}
    assert got == EXPECTED


def _csv(folder, name, rows):
    header = "province_code,date,title,prize_codes,prize_order,source_file\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "".join(",".join(r) + "\n" for r in rows))


PAY_ARROW = pa.schema([
    ("payment_id", pa.int64()), ("customer_id", pa.int64()), ("staff_id", pa.int32()),
    ("rental_id", pa.int64()), ("amount", pa.decimal128(5, 2)), ("payment_date", pa.timestamp("us")),
])


def test_revenue_counts_repeats_once_and_late_rows(spark):
    root = _scratch()
    src = os.path.join(root, "src")
    os.makedirs(src)
    staff = spark.createDataFrame([(1, 10), (2, 20)], "staff_id int, store_id int")
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    _drop(src, "p0.parquet", [(1, 1, 1, 1, Decimal("2.00"), jan), (2, 1, 2, 2, Decimal("3.00"), feb)], PAY_ARROW)
    _drop(src, "p1.parquet", [(1, 1, 1, 1, Decimal("2.00"), jan), (3, 1, None, 3, Decimal("-1.00"), jan)], PAY_ARROW)
    args = (spark, src, staff, f"{root}/totals", f"{root}/ckpt")
    payments_revenue.start(*args, max_files_per_trigger=1).awaitTermination()
    # a late January payment and a null amount arrive after a restart
    _drop(src, "p2.parquet", [(4, 2, 1, 4, Decimal("5.50"), jan), (5, 2, 1, 5, None, jan)], PAY_ARROW)
    payments_revenue.start(*args, max_files_per_trigger=1).awaitTermination()
    got = {(r.store_id, r.month): (r.revenue, r.payments)
           for r in payments_revenue.totals(spark, f"{root}/totals").collect()}
    assert got == {
        (10, dt.date(2024, 1, 1)): (Decimal("7.50"), 2),
        (20, dt.date(2024, 2, 1)): (Decimal("3.00"), 1),
        (None, dt.date(2024, 1, 1)): (Decimal("-1.00"), 1),
    }


def test_film_revenue_in_any_order_of_arrival(spark):
    root = _scratch()
    for name in ("payments", "rentals"):
        os.makedirs(f"{root}/{name}")
    inventory = spark.createDataFrame([(10, 1), (20, 2), (30, 2)], "inventory_id long, film_id int")

    def pay(name, *rows):
        _drop(f"{root}/payments", name, [(i, 1, 1, r, a and Decimal(a), T0) for i, r, a in rows],
              PAY_ARROW)

    def rent(name, *rows):
        _drop(f"{root}/rentals", name,
              [(r, T0, copy, 1, None, 1, T0 + dt.timedelta(days=day)) for r, copy, day in rows],
              RENTAL_ARROW)

    def run():
        film_revenue.start(spark, f"{root}/payments", f"{root}/rentals", inventory, f"{root}/out",
                           f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
        return {r.film_id: (r.revenue, r.payments)
                for r in film_revenue.totals(spark, f"{root}/out").collect()}

    # rental 2 has not arrived; payment 1 comes twice; 4 and 5 can never count
    pay("a.parquet", (1, 1, "2.00"), (2, 2, "3.00"), (4, None, "9.00"), (5, 1, None))
    pay("b.parquet", (1, 1, "2.00"))
    rent("a.parquet", (1, 10, 1))
    assert run() == {1: (Decimal("2.00"), 1)}
    # after a restart: the waiting rental, a refund, and a copy that nobody owns
    rent("b.parquet", (2, 20, 1), (3, 99, 1))
    pay("c.parquet", (1, 1, "2.00"), (6, 2, "-1.00"), (7, 3, "5.00"))
    assert run() == {1: (Decimal("2.00"), 1), 2: (Decimal("2.00"), 2)}
    # a later version moves rental 1 to another film, an older one changes nothing
    rent("c.parquet", (1, 30, 5), (2, 10, 0))
    assert run() == {2: (Decimal("4.00"), 3)}
