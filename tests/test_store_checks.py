from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import catalog as C
from ledgerline.plans import store_checks as S
from tests.conftest import assert_same

CASES = [
    (S.check_unique_keys_job, S.UNIQUE_KEYS_SQL),
    (S.check_foreign_keys_job, S.FOREIGN_KEYS_SQL),
    (S.check_film_domain_job, S.FILM_DOMAIN_SQL),
    (S.store_delete_set_null_job, S.STORE_DELETE_SQL),
    (C.film_term_vector_job, C.FILM_TERM_VECTOR_SQL),
    (C.table_profile_job, C.TABLE_PROFILE_SQL),
    (C.global_view_query_job, C.GLOBAL_VIEW_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_unique_keys_find_planted_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = {(r.key_value, r.rows) for r in S.repeated_keys(df, "t", ["k"]).collect()}
    assert got == {("1", 2), ("NULL", 1)}


def test_consecutive_ids_match_brute_force(spark):
    rows = [(i, dt.date(2023, 1 + i % 12, 1), dt.datetime(2023, 1, 1) + dt.timedelta(i % 5))
            for i in range(200, 0, -1)]
    new = spark.createDataFrame(rows, "customer_id long, create_date date, last_update timestamp_ntz")
    existing = spark.createDataFrame([(900,), (1000,)], "customer_id long")
    order = ["create_date", "last_update", "customer_id"]
    got = {r.source_id: r.new_id for r in S.assign_ids(existing, new, "customer_id", order).collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    want = {r[0]: 1000 + i + 1 for i, r in enumerate(expected)}
    assert got == want
    again = S.assign_ids(existing, new.repartition(3), "customer_id", order).collect()
    assert {r.source_id: r.new_id for r in again} == want


def test_consecutive_ids_start_at_one_without_existing(spark):
    new = spark.createDataFrame([(5, 1), (3, 2)], "customer_id long, o int")
    existing = spark.createDataFrame([], "customer_id long")
    got = sorted((r.source_id, r.new_id) for r in S.assign_ids(
        existing, new, "customer_id", ["o", "customer_id"]).collect())
    assert got == [(3, 2), (5, 1)]


def test_update_stamps_matched_rows_only(spark):
    # made-up addresses for the test
    table = spark.createDataFrame(
        [(1, "A@X", dt.datetime(2020, 1, 1)), (2, "b@x", dt.datetime(2020, 1, 1))],
        "customer_id long, email string, last_update timestamp_ntz",
    )
    updates = spark.createDataFrame([(1, "a@x"), (9, "z@x")], "customer_id long, email string")
    now = dt.datetime(2025, 1, 1)
    got = {r.customer_id: r for r in S.update_with_timestamp(table, updates, "customer_id", now).collect()}
    assert set(got) == {1, 2}
    assert got[1].email == "a@x" and got[1].last_update == now
    assert got[2].email == "b@x" and got[2].last_update == dt.datetime(2020, 1, 1)


def test_defaults_fill_missing_columns_only(spark):
    batch = spark.createDataFrame([(1, None)], "customer_id long, active int")
    cols = ["customer_id", "activebool", "create_date", "active", "last_update"]
    t = dt.datetime(2025, 1, 1)
    r = S.apply_defaults(batch, S.renter_defaults(t), cols).collect()[0]
    assert r.activebool is True and r.create_date == dt.date(2025, 1, 1)
    assert r.active is None and r.last_update == t


def test_delete_set_null_changes_only_matching_rows(spark):
    stores = spark.createDataFrame([(1,), (2,)], "store_id int")
    staff = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "staff_id int, store_id int")
    remaining, updated, counts = S.delete_set_null(stores, "store_id", 2, {"staff": (staff, "store_id")})
    assert [r.store_id for r in remaining.collect()] == [1]
    assert sorted((r.staff_id, r.store_id) for r in updated["staff"].collect()) == [
        (1, 1), (2, None), (3, None)]
    assert counts.collect()[0].rows_changed == 2


def test_term_vector_positions(spark):
    films = spark.createDataFrame(
        [(1, "THE Café of Dreams", "A dream, a café 2 dreams"), (2, "AN", None)],
        "film_id int, title string, description string",
    )
    got = {(r.film_id, r.term): r.positions for r in C.film_term_vector(films).collect()}
    assert got[(1, "café")] == [2, 8]
    assert got[(1, "dreams")] == [4, 10]
    assert got[(1, "2")] == [9]
    assert (1, "the") not in got and all(k[0] == 1 for k in got)


def test_cascade_and_restrict(spark):
    staff = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "staff_id int, store_id int")
    changes = spark.createDataFrame([(2, 20)], "old_key int, new_key int")
    got = sorted((r.staff_id, r.store_id) for r in S.cascade_key_changes(staff, "store_id", changes).collect())
    assert got == [(1, 1), (2, 20), (3, None)]
    deleted = spark.createDataFrame([(1,), (9,)], "store_id int")
    blocked = S.blocked_deletes(deleted, "store_id", {"staff": (staff, "store_id")}).collect()
    assert [(r.store_id, r.child_table, r.rows) for r in blocked] == [(1, "staff", 1)]
