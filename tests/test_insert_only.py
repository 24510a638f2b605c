"""The set-based insert-only load against a batch-by-batch simulation."""

from __future__ import annotations

import datetime as dt
import random

from shoplake.operators import insert_only
from shoplake.plans import loads
from shoplake.schema import PURCHASES

COLS = PURCHASES.column_names


def simulate(rows):
    """Apply batches one by one, in upload order, as the load is specified."""
    stored, status = {}, []
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[6], []).append(r)
    for b in sorted(by_batch):
        batch = by_batch[b]
        keyed = {}
        for r in batch:
            if all(v is None for v in r[:5]):
                status.append((r, "empty"))
            elif r[0] is None:
                status.append((r, "null_key"))
            else:
                keyed.setdefault(r[0], []).append(r)
        for k, rs in keyed.items():
            if k in stored:
                status += [(r, "existing") for r in rs]
            elif len({r[:5] for r in rs}) > 1:
                status += [(r, "conflicting") for r in rs]
            else:
                first = min(rs, key=lambda r: r[5])
                stored[k] = first
                status.append((first, "inserted"))
                status += [(r, "repeated") for r in rs if r is not first]
    return stored, status


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1, 6)
    rows = []
    for _ in range(n):
        day = rnd.randint(0, 9)
        ts = base + dt.timedelta(days=day)
        key = rnd.choice([None] + list(range(1, 60)))
        qty = rnd.choice([None, 1, 2])
        date = rnd.choice(["2023-01-01", None, "01-01-2023"])
        pid = rnd.choice(["P1", "P2", " "])
        if rnd.random() < 0.05:
            key, qty, date, cust, pid = None, None, None, None, None
        else:
            cust = rnd.choice([10, 11, None])
        rows.append((key, qty, date, cust, pid, f"order_data/{ts:%Y-%m-%d}.csv", ts))
    # Exact repeats inside one batch, and a key that conflicts first and agrees later.
    rows += [rows[3], rows[3]]
    rows += [(500, 1, "2023-01-01", 1, "P1", "order_data/2023-01-01.csv", base),
             (500, 2, "2023-01-01", 1, "P1", "order_data/2023-01-01.csv", base),
             (500, 3, "2023-01-01", 1, "P1", "order_data/2023-01-02.csv", base + dt.timedelta(days=1))]
    return rows


def test_stored_rows_match_simulation(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, PURCHASES.struct_type())
    want, _ = simulate(rows)
    got = {r["order_id"]: tuple(r) for r in loads.first_seen(df, PURCHASES).collect()}
    assert got == want
    plan_rows = insert_only.stored_rows(loads.first_seen_plan(df, PURCHASES)).select(COLS).collect()
    assert {r[0]: tuple(r) for r in plan_rows} == want
    assert got[500][1] == 3
    assert sorted(r[0] for r in loads.first_seen_keys(df, PURCHASES).collect()) == sorted(want)


def test_status_counts_match_simulation(spark, tmp_path):
    rows = make_rows(seed=11)
    df = spark.createDataFrame(rows, PURCHASES.struct_type())
    _, status = simulate(rows)
    want = {}
    for r, cls in status:
        want.setdefault(r[5], {}).setdefault(cls, 0)
        want[r[5]][cls] += 1
    got = loads.load_entity(df, PURCHASES, str(tmp_path / "store"), on_invalid=None,
                            status_by=("upload_file",)).collect()
    for r in got:
        w = want[r["upload_file"]]
        assert r["rows_empty"] == w.get("empty", 0)
        assert r["rows_null_key"] == w.get("null_key", 0)
        assert r["rows_existing"] == w.get("existing", 0)
        assert r["rows_conflicting"] == w.get("conflicting", 0)
        assert r["rows_repeated"] == w.get("repeated", 0)
        assert r["rows_inserted"] == w.get("inserted", 0)
        assert r["rows_read"] == sum(w.values())


def stored(spark, store):
    from shoplake.operators import store as st
    rows = st.read_stored(spark, store, "purchases", PURCHASES.struct_type()).drop(st.UNIT)
    return {r[0]: tuple(r) for r in rows.collect()}


def test_a_batch_split_over_two_units_is_kept_whole(spark, tmp_path):
    rows = [r for r in make_rows(seed=4) if r[0] is not None]
    store, half = str(tmp_path / "store"), len({r[0] for r in rows}) // 2
    first = set(sorted({r[0] for r in rows})[:half])
    for number, part in enumerate(([r for r in rows if r[0] in first], [r for r in rows if r[0] not in first])):
        frame = spark.createDataFrame(part, PURCHASES.struct_type())
        for _ in range(2):  # the second run replays the micro-batch
            loads.load_entity(frame, PURCHASES, store, on_invalid=None, unit=f"stream-x-{number}")
    assert stored(spark, store) == simulate(rows)[0]


def test_rerun_inserts_nothing(spark, tmp_path):
    rows = make_rows(seed=3)
    df = spark.createDataFrame(rows, PURCHASES.struct_type())
    store = str(tmp_path / "store")
    first = loads.load_entity(df, PURCHASES, store, on_invalid=None).collect()[0]
    again = loads.load_entity(df, PURCHASES, store, on_invalid=None).collect()[0]
    assert first["rows_inserted"] > 0
    assert again["rows_inserted"] == 0
    assert again["rows_repeated"] == 0
    classified = ("rows_inserted", "rows_repeated", "rows_existing", "rows_conflicting")
    assert sum(again[c] for c in classified) == sum(first[c] for c in classified)
    assert again["rows_read"] == first["rows_read"]
    want, _ = simulate(rows)
    assert stored(spark, store) == want
    # A third load brings one new key, under a batch name that is already logged.
    late = (999_999, 1, "2024-01-01", 5, "P1", "f-late", rows[0][6])
    third = loads.load_entity(spark.createDataFrame([late], PURCHASES.struct_type()), PURCHASES, store,
                              on_invalid=None).collect()[0]
    assert third["rows_inserted"] == 1
    assert stored(spark, store) == want | {late[0]: late}


def test_gate_rejects_whole_batch_and_quarantine_keeps_valid(spark, tmp_path):
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, 2, "2024-01-01", 5, "P1", "f1", ts),
            (2, 3, "2024-01-01", 5, "P1", "f1", ts),
            (3, 99, "2024-01-01", 5, "P1", "f1", ts)]
    df = spark.createDataFrame(rows, PURCHASES.struct_type())
    gate = loads.load_entity(df, PURCHASES, str(tmp_path / "a"), on_invalid="reject_batch").collect()[0]
    assert (gate["rows_inserted"], gate["rows_rejected"]) == (0, 3)
    q = loads.load_entity(df, PURCHASES, str(tmp_path / "b"), on_invalid="quarantine").collect()[0]
    assert (q["rows_inserted"], q["rows_quarantined"]) == (2, 1)
    quarantine = spark.read.parquet(str(tmp_path / "b" / "purchases_quarantine"))
    assert [list(r["failed_rules"]) for r in quarantine.collect()] == [["quantity"]]


def test_resume_overwrites_unlogged_partial_write(spark, tmp_path):
    from shoplake.operators import store as st
    rows = make_rows(seed=5)
    df = spark.createDataFrame(rows, PURCHASES.struct_type())
    want, _ = simulate(rows)
    store = str(tmp_path / "store")
    cut = dt.datetime(2023, 1, 5)
    loads.load_entity(df.where(df.uploaded_at < cut), PURCHASES, store, on_invalid=None)
    # A stopped run: half of the next batch's rows written, nothing logged.
    nxt = min(r[6] for r in rows if r[6] >= cut)
    partial = [v for k, v in want.items() if v[6] == nxt][::2]
    st.write_rows(spark.createDataFrame(partial, PURCHASES.struct_type()), store, "purchases", st.new_unit())
    loads.resume_load(df, PURCHASES, store)
    got = st.read_stored(spark, store, "purchases", PURCHASES.struct_type()).drop(st.UNIT)
    assert {r[0]: tuple(r) for r in got.collect()} == want


def test_a_load_looks_up_its_keys_in_their_parts_alone(spark, tmp_path):
    from shoplake.operators import store as st
    ts, store = dt.datetime(2024, 1, 1), str(tmp_path / "store")
    order = lambda key, file, quantity=1: (key, quantity, "2024-01-01", 5, "P1", file, ts)
    frame = lambda rows: spark.createDataFrame(rows, PURCHASES.struct_type())
    loads.load_entity(frame([order(k, "f1") for k in range(2000)]), PURCHASES, store, on_invalid=None)
    part = frame([order(7, "f2")]).select(st.key_part("order_id")).first()[0]
    keys = st.stored_keys(spark, store, "purchases", PURCHASES.struct_type(), "order_id", [part])
    assert {f"/{st.KEY_PART}={part}/" in name for name in keys.inputFiles() if "/_keys/" in name} == {True}
    assert 7 in {r[0] for r in keys.collect()} and keys.count() < 40
    # Rows committed without key files, and rows that a correction left in place, count as stored too.
    st.write_unit(frame([order(5000, "f2")]), store, "purchases", st.new_unit(), ["f2"])
    again = loads.load_entity(frame([order(k, "f3", 2) for k in (7, 5000, 6000)]), PURCHASES, store, on_invalid=None).first()
    assert (again["rows_existing"], again["rows_inserted"]) == (2, 1)
    st.rewrite(spark, store, "purchases", PURCHASES.struct_type(), lambda rows: rows.where("order_id != 7"), "order_id")
    last = loads.load_entity(frame([order(k, "f4", 3) for k in (7, 8, 5000, 6000)]), PURCHASES, store, on_invalid=None).first()
    assert (last["rows_existing"], last["rows_inserted"]) == (3, 1)
    assert stored(spark, store)[7] == order(7, "f4", 3)


def test_a_load_writes_each_row_once_with_its_counts(spark, tmp_path):
    from shoplake.operators import store as st
    ts, store = dt.datetime(2024, 1, 1), str(tmp_path / "store")
    order = lambda key, file, quantity=1: (key, quantity, "2024-01-01", 5, "P1", file, ts)
    # Order 2 disagrees with itself, order 3 comes twice.
    rows = [order(1, "f1"), order(2, "f1"), order(2, "f1", 9), order(3, "f1"), order(3, "f1")]
    status = loads.load_entity(spark.createDataFrame(rows, PURCHASES.struct_type()), PURCHASES, store, on_invalid=None).first()
    assert (status["rows_conflicting"], status["rows_repeated"], status["rows_inserted"]) == (2, 1, 2)
    written = spark.read.parquet(st.table_path(store, "purchases"))
    assert sorted((r["order_id"] or 0, r["n"]) for r in written.collect()) == [(0, 2), (1, 1), (3, 2)]
    assert stored(spark, store) == {1: order(1, "f1"), 3: order(3, "f1")}


def test_upload_columns_move_only_if_read(spark):
    df = spark.createDataFrame([], PURCHASES.struct_type())
    stored = loads.first_seen(df.repartition(2), PURCHASES)

    def plan(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString()
    assert "upload_file" in plan(stored)
    assert "min(struct(upload_file" not in plan(stored.select("order_id", "quantity"))
    assert "struct(upload_file" in plan(stored.select("order_id", "upload_file"))
