"""Readers, column operators, rollups, upserts and price lists on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from orderlake.operators import columns, rollups, sync
from orderlake.plans import pages, price_list
from orderlake.sources import exports

UTC = dt.timezone.utc


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_keyed_csv_last_row_wins_and_bom_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(os.path.join(folder, "snap.csv"),
                  "\ufeffid,name,note\n"
                  "1,Ada,\"two\nlines\"\n"
                  ",Blank,x\n"
                  "2,Bo,\"say \"\"hi\"\"\"\n"
                  "1,Ada Late,final\n"
                  "  ,Spaces,y\n")
    got = {r.id: (r.name, r.note) for r in exports.read_keyed_csv(spark, path, None, "id").collect()}
    assert got == {"1": ("Ada Late", "final"), "2": ("Bo", 'say "hi"')}
    schema = StructType([StructField("id", StringType()), StructField("name", StringType()),
                         StructField("note", StringType())])
    typed = exports.read_keyed_csv(spark, path, schema, "id", order_by=["name"])
    assert {r.id: r.name for r in typed.collect()} == {"1": "Ada Late", "2": "Bo"}
    missing = exports.read_keyed_csv(spark, os.path.join(folder, "none.csv"), schema, "id")
    assert missing.count() == 0 and missing.columns == ["id", "name", "note"]


def test_result_envelopes_and_plain_arrays(spark):
    envelope = {"schema": {"fields": [{"name": "id"}, {"name": "total"}]},
                "rows": [{"f": [{"v": "o1"}, {"v": "12.5"}]}, {"f": [{"v": "o2"}, {"v": "x"}]}]}
    plain = [{"id": "o3", "total": 4}, {"id": "o4"}]
    docs = spark.createDataFrame([(json.dumps(envelope),), (" " + json.dumps(plain),)], "json string")
    schema = StructType([StructField("id", StringType()), StructField("total", DoubleType())])
    got = sorted(tuple(r) for r in exports.read_result_envelopes(docs, schema).collect())
    assert got == [("o1", 12.5), ("o2", None), ("o3", 4.0), ("o4", None)]


def test_id_maps_flat_and_nested(spark):
    docs = spark.createDataFrame([('{"101": "page-a", "102": "page-b"}',),
                                  ('{"ann@example.com": {"page_id": "page-c", "name": "Ann"}}',)], "json string")
    got = sorted(tuple(r) for r in exports.read_id_maps(docs).collect())
    assert got == [("101", "page-a", None), ("102", "page-b", None), ("ann@example.com", "page-c", "Ann")]


def test_flatten_pages_round_trips_built_payloads(spark):
    orders = spark.createDataFrame(
        [("o1", "ORD-1", "confirmed", 12.5, "first note"), ("o2", "ORD-2", None, None, "  ")],
        "id string, order_number string, state string, total double, customer_notes string")
    built = pages.entity_pages(orders, "order").select(F.col("source_id").alias("page_id"), F.col("payload").alias("properties"))
    spec = {"order_number": ("Order", "text"), "state": ("State", "select"), "total": ("Total", "number"),
            "notes": ("Customer notes", "text")}
    got = sorted(tuple(r) for r in exports.flatten_property_pages(built, spec).collect())
    assert got == [("o1", "ORD-1", "confirmed", 12.5, "first note"), ("o2", "ORD-2", "", 0.0, "")]


def test_flatten_pages_reads_fragments_formulas_and_rollups(spark):
    # Made-up page-store pages in the read-back shape: fragment lists and computed numbers.
    page = {"Name": {"type": "title", "title": [{"plain_text": "Lime "}, {"text": {"content": "box"}}]},
            "Lines total": {"type": "rollup", "rollup": {"type": "number", "number": 40.25}},
            "Total": {"type": "formula", "formula": {"type": "number", "number": 42.0}},
            "Odd": {"type": "people", "people": []}}
    df = spark.createDataFrame([("p1", json.dumps(page)), ("p2", "not json")], "page_id string, properties string")
    spec = {"name": ("Name", "text"), "lines": ("Lines total", "number"), "total": ("Total", "number"),
            "odd": ("Odd", "text"), "absent": ("Nope", "number")}
    got = sorted(tuple(r) for r in exports.flatten_property_pages(df, spec).collect())
    assert got == [("p1", "Lime box", 40.25, 42.0, "", 0.0), ("p2", "", 0.0, 0.0, "", 0.0)]


def test_coerce_columns(spark):
    df = spark.createDataFrame([(" 2.9 ", "1234", "15", " TRUE ", " Confirmed ", "x"),
                                ("-2.9", "12d", "abc", "no", "weird", None)],
                               "qty string, cents string, pct string, flag string, state string, other string")
    spec = {"qty": "int", "cents": "cents", "pct": "percent", "flag": "bool",
            "state": ("enum", ("open", "confirmed"))}
    got = [tuple(r) for r in columns.coerce_columns(df, spec).collect()]
    assert got == [(2, 12.34, 0.15, True, "confirmed", "x"), (-2, None, None, False, None, None)]
    zeroed = columns.coerce_columns(df, {"cents": "cents"}, bad_number=0).select("cents").collect()
    assert [r.cents for r in zeroed] == [12.34, 0.0]


def test_localize_timestamps_parses_text_forms(spark):
    df = spark.createDataFrame([("2025-07-01 00:30:00 UTC",), ("2025-12-01T13:00:00Z",), ("2025-12-31 14:00:00",),
                                ("garbage",)], "t string")
    got = [tuple(r) for r in columns.localize_timestamps(df, ["t"], "Australia/Sydney")
           .select("t_epoch", "t_local_date", "t_local").collect()]
    assert got[0] == (int(dt.datetime(2025, 7, 1, 0, 30, tzinfo=UTC).timestamp()), dt.date(2025, 7, 1),
                      "2025-07-01T10:30:00+10:00")
    assert got[1][2] == "2025-12-02T00:00:00+11:00" and got[1][1] == dt.date(2025, 12, 2)
    assert got[2][1] == dt.date(2026, 1, 1)
    assert got[3] == (None, None, None)


def test_canonicalize_columns(spark):
    df = spark.createDataFrame([(" 007 ", "None", "k")], "a string, b string, c string")
    assert tuple(columns.canonicalize_columns(df, ["a", "b"]).first()) == ("7.00", "", "k")


def test_filter_month_and_relative_dates(spark):
    df = spark.createDataFrame([
        ("a", "confirmed", dt.datetime(2026, 2, 1, tzinfo=UTC), dt.date(2026, 3, 3)),
        ("b", "Cancelled ", dt.datetime(2026, 2, 10, tzinfo=UTC), dt.date(2026, 2, 12)),
        ("c", "open", None, dt.date(2026, 2, 28)),
        ("d", "open", dt.datetime(2026, 3, 1, tzinfo=UTC), dt.date(2026, 2, 2)),
    ], "id string, state string, opened_at timestamp, fulfillment_date date")

    def ids(d):
        return sorted(r.id for r in d.collect())

    assert ids(columns.filter_month(df, "2026-02")) == ["a", "c"]
    assert ids(columns.filter_month(df, "2026-02", states=["cancelled"])) == ["b"]
    assert ids(columns.filter_month(df, "2026-02", date_field="fulfillment_date")) == ["c", "d"]
    as_of = dt.date(2026, 2, 27)
    assert ids(columns.filter_relative_dates(df, "fulfillment_date", as_of, 0, 1)) == ["c"]
    assert ids(columns.filter_relative_dates(df, "fulfillment_date", as_of, 1, 1)) == ["c"]
    assert ids(columns.filter_relative_dates(df, "fulfillment_date", as_of, (-1, "months"))) == ["a", "b", "c", "d"]
    assert ids(columns.filter_relative_dates(df, "fulfillment_date", as_of, -20)) == ["a", "b", "c"]


def test_quarter_bounds_end_on_last_day(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),)], "d date")
    rows = columns.quarter_bounds(df, "d").orderBy("d").collect()
    assert (rows[0].current_quarter_end, rows[0].current_quarter_label) == (dt.date(2025, 12, 31), "Oct - Dec '25")
    assert (rows[1].prior_quarter_start, rows[1].prior_quarter_end, rows[1].prior_quarter_label) == \
        (dt.date(2025, 10, 1), dt.date(2025, 12, 31), "Oct - Dec '25")
    assert rows[1].current_quarter_label == "Jan - Mar '26"


def test_validate_records_sets_rows_aside(spark):
    df = spark.createDataFrame([("o1", "N1", ["a", "b"], [1, 2]), ("o2", " ", ["a"], [1, 2]), ("o3", "N3", None, None)],
                               "id string, number string, skus array<string>, qtys array<int>")
    ok, bad = columns.split_valid(columns.validate_records(df, ["number"], [("skus", "qtys")]))
    assert sorted(r.id for r in ok.collect()) == ["o1", "o3"]
    assert [tuple(r.problems) for r in bad.collect()] == [("missing number", "length mismatch skus/qtys")]


def test_period_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(200)), rng.randrange(-5, 50))
            for _ in range(300)] + [("lonely", dt.date(2030, 1, 1), 9)]
    df = spark.createDataFrame(rows, "k string, d date, amt long")
    periods = {"q1": (dt.date(2025, 1, 1), dt.date(2025, 3, 31)), "q2": (dt.date(2025, 4, 1), dt.date(2025, 6, 30))}
    got = {r.k: (r.amt_q1, r.amt_q2) for r in rollups.period_sums(df, ["k"], "d", ["amt"], periods).collect()}
    want = {}
    for k, d, a in rows:
        s = want.setdefault(k, [0, 0])
        for i, (lo, hi) in enumerate(periods.values()):
            if lo <= d <= hi:
                s[i] += a
    assert got == {k: tuple(v) for k, v in want.items()}
    dense = rollups.period_sums(df, ["k"], "d", ["amt"], periods, keep_empty=False)
    assert "lonely" not in {r.k for r in dense.collect()}


def test_value_changes(spark):
    df = spark.createDataFrame([("i", 1, "CIF"), ("i", 1, "CIF"), ("i", 2, None), ("i", 3, "FOB"),
                                ("i", 4, "FOB"), ("i", 5, "CIF"), ("j", 1, "EXW")], "k string, t int, v string")
    got = [tuple(r) for r in rollups.value_changes(df, "k", "t", "v").orderBy("k", "t").collect()]
    assert got == [("i", 5, "FOB", "CIF")]


def test_batch_slice_covers_every_row_once(spark):
    df = spark.createDataFrame([(i % 3, f"r{i}") for i in range(10)], "g int, name string")
    seen = []
    for start in range(0, 10, 4):
        seen += [r.name for r in rollups.batch_slice(df, ["g"], start, 4).collect()]
    assert sorted(seen) == sorted(f"r{i}" for i in range(10)) and len(seen) == 10
    assert rollups.batch_slice(df, ["g"], 0, 0).count() == 10


def test_upsert_by_key(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v long")
    ups = spark.createDataFrame([("b", 20), ("b", 21), ("c", 3)], "id string, v long")
    got = sorted(tuple(r) for r in sync.upsert_by_key(cur, ups, "id", order_by=["v"]).collect())
    assert got == [("a", 1), ("b", 21), ("c", 3)]


def test_price_lines_as_of_and_own_price_wins(spark):
    def t(d):
        return dt.datetime(2026, 1, d, tzinfo=UTC)

    plist = spark.createDataFrame([("c1", "v1", t(1), 10.0), ("c1", "v1", t(10), 12.0), ("c2", "v1", t(1), 9.0)],
                                  "customer_id string, variant_id string, effective_from timestamp, price double")
    lines = spark.createDataFrame([("l1", "c1", "v1", t(5), None), ("l2", "c1", "v1", t(12), None),
                                   ("l3", "c1", "v1", t(12), 11.0), ("l4", "c3", "v1", t(12), None),
                                   ("l5", "c2", "v1", t(1), None)],
                                  "id string, customer_id string, variant_id string, opened_at timestamp, "
                                  "unit_price double")
    got = {r.id: (r.list_price, r.price, r.price_source) for r in price_list.price_lines(lines, plist).collect()}
    assert got == {"l1": (10.0, 10.0, "list"), "l2": (12.0, 12.0, "list"), "l3": (12.0, 11.0, "line"),
                   "l4": (None, None, None), "l5": (9.0, 9.0, "list")}


def test_price_list_audit(spark):
    def t(d):
        return dt.datetime(2026, 1, d, tzinfo=UTC)

    orders = spark.createDataFrame(
        [("o1", t(1), t(1), "c1", t(1)), ("o2", t(3), t(3), "c1", t(3)), ("o3", t(2), t(2), "c2", t(2))],
        "id string, updated_at timestamp, synced_at timestamp, customer_id string, opened_at timestamp")
    lines = spark.createDataFrame(
        [("l1", t(1), t(1), "o1", "v1", 1000), ("l2", t(3), t(3), "o2", "v1", 1200),
         ("l3", t(2), t(2), "o3", "v1", 900), ("l4", t(1), t(1), "o2", "v2", 500)],
        "id string, updated_at timestamp, synced_at timestamp, order_id string, variant_id string, "
        "unit_price_amount long")
    plist = spark.createDataFrame([("c1", "v1", t(1), 12.0), ("c2", "v1", t(1), 9.5), ("c1", "v9", t(1), 1.0)],
                                  "customer_id string, variant_id string, effective_from timestamp, price double")
    got = {(r.customer_id, r.variant_id): (None if r.last_order_price is None else float(r.last_order_price), r.status)
           for r in price_list.price_list_audit(plist, lines, orders).collect()}
    # l4 was synced before its order's last edit, so it is a removed line and does not count.
    assert got == {("c1", "v1"): (12.0, "matched"), ("c2", "v1"): (9.0, "different"),
                   ("c1", "v9"): (None, "never ordered")}


def test_long_ids_survive_coercion(spark):
    schema = StructType([StructField("n", LongType())])
    df = spark.createDataFrame([(123456789012,)], schema)
    assert columns.coerce_columns(df, {"n": "int"}).first().n == 123456789012


def test_similar_pairs_finds_every_pair_above_threshold(spark):
    from orderlake.plans import pricing

    rng = random.Random(11)
    alphabet = "abcde fgh"
    names = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 12))) for _ in range(120)})
    queries = names[::3] + ["".join(rng.choice(alphabet) for _ in range(6)) for _ in range(30)]
    n = spark.createDataFrame([(x,) for x in names], "name string")
    q = spark.createDataFrame([(x,) for x in set(queries)], "query string")
    nf = pricing._features(n, "name", "name").select("name", "f", F.col("w").alias("nw"), F.col("norm").alias("nn"))
    qf = pricing._features(q, "query", "query").select("query", "f", F.col("w").alias("qw"),
                                                        F.col("norm").alias("qn"))
    brute = (qf.join(nf, "f").groupBy("query", "name")
             .agg((F.sum(F.col("qw") * F.col("nw")) / (F.first("qn") * F.first("nn"))).alias("score")))
    for t in (0.3, 0.5, 0.7):
        want = {(r.query, r.name): r.score for r in brute.filter(F.col("score") >= t - 1e-12).collect()}
        got = {(r.query, r.name): r.score for r in pricing.similar_pairs(qf, nf, t).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    # Pairs are far more than names, so none may wait in a task for others.
    plan = pricing.similar_pairs(qf, nf, 0.5)._jdf.queryExecution().toString()
    assert not re.search(r"query#\d+, name#\d+\], functions=", plan)


def _greedy_route(stops, depot):
    """Nearest neighbour by hand: stops as (job_id, lon, lat), ties to the lower job id."""
    import math

    def dist(a, b):
        lo1, la1, lo2, la2 = map(math.radians, (a[0], a[1], b[0], b[1]))
        return math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2

    left = sorted(stops)
    here, order = depot, []
    while left:
        nxt = min(left, key=lambda s: (dist(here, (s[1], s[2])), s[0]))
        order.append(nxt[0])
        left.remove(nxt)
        here = (nxt[1], nxt[2])
    return order


def test_history_table_appends_and_partitions_by_month(spark):
    from orderlake.sources.history import history_table

    rows = [("o1", "c1", dt.date(2026, 1, 5)), ("o2", "c2", None), ("o3", "c1", dt.date(2026, 2, 1))]
    df = spark.createDataFrame(rows, "id string, customer_id string, fulfillment_date date")
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "orders")
    history_table(spark, df, path, "fulfillment_date", "customer_id")
    back = history_table(spark, df, path, "fulfillment_date", "customer_id")
    assert back.count() == 6
    assert sorted(d for d in os.listdir(path) if d.startswith("fulfillment_month=")) == [
        "fulfillment_month=2026-01", "fulfillment_month=2026-02", "fulfillment_month=none"]
    assert back.filter("fulfillment_month = '2026-02'").select("id").distinct().first().id == "o3"


def test_report_views_take_sql_parameters(spark, base):
    from orderlake.plans import forecast
    from orderlake.sources.tables import read_table

    sales, fc = read_table(spark, base, "invoice_lines"), read_table(spark, base, "forecast_months")
    views = forecast.publish_report_views(spark, sales, fc, forecast.REPORT_AS_OF)
    some = views["forecast_vs_actual"].select("customer_id").first().customer_id
    got = spark.sql("SELECT count(*) AS n FROM forecast_vs_actual WHERE customer_id = :id", args={"id": some})
    assert got.first().n == 1
    assert set(views) == {"fiscal_actuals", "forecast_vs_actual", "forecast_vs_actual_by_product"}
