"""Approximate, learned and graph reports against exact or brute-force versions."""

import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import bill_analytics as BA
from tallyspark.plans import bills as B
from tallyspark.plans import cross as X
from tallyspark.plans import identity as I
from tallyspark.plans import ledger as L
from tallyspark.plans import ledger_sketches as LS
from tallyspark.plans import models as M
from tests.rows import bill, bill_rows, ledger_rows, move


def test_distinct_payers_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    led = jobs.ledger(spark, root)
    got = {(r.unit, r.month): r.payers for r in LS.approx_distinct_payers(led).collect()}
    exact = (
        led.filter((F.col("credit") > 0) & F.col("txn_date").isNotNull() & F.col("holder_name").isNotNull())
        .groupBy("unit", F.date_format("txn_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("holder_name").alias("n"))
    )
    want = {(r.unit, r.month): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_arrears_quantiles_within_one_percent_of_rank(spark, data_dir):
    bills = jobs.bills(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.unit: r for r in BA.approx_arrears_quantiles(bills).collect()}
    per = (
        bills.filter((F.col("unpaid_flag") == "Belum") & F.col("student_id").isNotNull() & F.col("unit").isNotNull())
        .groupBy("unit", "student_id")
        .agg(F.coalesce(F.sum("outstanding"), F.lit(0)).alias("o"))
        .collect()
    )
    by_unit = defaultdict(list)
    for r in per:
        by_unit[r.unit].append(r.o)
    assert got.keys() == by_unit.keys()
    for unit, values in by_unit.items():
        values.sort()
        n = len(values)
        assert got[unit].students == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[unit][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_hitters_are_exact_shares(spark):
    rows = [move(i, party_raw=f"{'MINIMART, ' if i % 3 == 0 else f'Kasir {i}, '}\nAni") for i in range(300)]
    got = {(r.role, r.value): r.share for r in LS.heavy_hitter_parties(L.normalize_ledger(ledger_rows(spark, rows))).collect()}
    assert abs(got[("user", "MINIMART")] - 100 / 300) < 1e-9
    assert got[("holder", "Ani")] == 1.0
    assert not any(v.startswith("Kasir") for _, v in got)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_identity_clusters_match_union_find(spark):
    # A chain of ids linked by names, a separate pair, a loner and a nameless id.
    names = [("1", "a"), ("2", "a"), ("2", " B"), ("3", "b "), ("3", "c"), ("4", "C"), ("7", "x"), ("8", "X"), ("9", "solo")]
    rows = [bill(i, student_id=s, student_name=n) for i, (s, n) in enumerate(names)]
    rows.append(bill(99, student_id="5", student_name=None))
    got = {r.student_id: (r.cluster_id, r.size) for r in I.student_identity_clusters(B.normalize_bills(bill_rows(spark, rows))).collect()}
    by_name = defaultdict(list)
    for s, n in names:
        by_name[n.strip().upper()].append(s)
    edges = [(ids[0], x) for ids in by_name.values() for x in ids] + [("5", "5")]
    comp = _components(edges)
    sizes = defaultdict(int)
    for x, c in comp.items():
        sizes[c] += 1
    assert got == {x: (c, sizes[c]) for x, c in comp.items()}


def test_identity_clusters_follow_a_long_chain(spark):
    # Made-up chain: id i shares a name with id i + 1, numbered so labels must travel far.
    n = 40
    rows = []
    for i in range(n):
        sid = f"{1000 + (i * 7) % n:04d}"
        rows.append(bill(2 * i, student_id=sid, student_name=f"name{i}"))
        rows.append(bill(2 * i + 1, student_id=sid, student_name=f"name{i + 1}"))
    got = I.student_identity_clusters(B.normalize_bills(bill_rows(spark, rows))).collect()
    assert {r.cluster_id for r in got} == {"1000"} and {r.size for r in got} == {n}


def test_fifo_allocation_pays_the_oldest_bills_first(spark):
    bills = [
        bill(1, bill_name="SPP BULAN AGUSTUS", due_date_raw="2024-08-11", bill_date_raw="2024-08-01"),
        bill(2, bill_name="SPP BULAN JULI", due_date_raw="2024-07-11"),
        bill(3, bill_name="SPP BULAN SEPTEMBER", due_date_raw="2024-09-11", bill_date_raw="2024-09-01"),
    ]
    ledger = [move(1, credit_raw="150,000"), move(2, credit_raw="20,000")]
    got = X.payment_allocation_fifo(B.normalize_bills(bill_rows(spark, bills)), L.normalize_ledger(ledger_rows(spark, ledger)))
    alloc = [(r.bill_name, r.allocated, r.remaining) for r in got.orderBy("seq").collect()]
    assert alloc == [
        ("SPP BULAN JULI", Decimal("100000.00"), Decimal("0.00")),
        ("SPP BULAN AGUSTUS", Decimal("70000.00"), Decimal("30000.00")),
        ("SPP BULAN SEPTEMBER", Decimal("0.00"), Decimal("100000.00")),
    ]


def test_risk_model_beats_chance_on_held_out_students(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    bills = BA.current_bills(jobs.bills(spark, os.path.join(data_dir, "sf0.1")))
    years = M._years(bills)
    data = M.risk_training_set(bills, years[-2], years[-1])
    train, test = data.randomSplit([0.7, 0.3], seed=5)
    model = M.risk_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_forecast_extends_a_linear_series(spark):
    rows = [move(m, txn_raw=f"15-{m:02d}-2024 08:00", credit_raw=str(1000 + 100 * m)) for m in range(1, 7)]
    got = M.monthly_revenue_forecast(L.normalize_ledger(ledger_rows(spark, rows)), horizon=2)
    fc = {r.month: r.credit for r in got.filter("kind = 'forecast'").collect()}
    assert fc == {"2024-07": Decimal("1700.00"), "2024-08": Decimal("1800.00")}


def test_risk_model_scores_every_open_bill(spark, data_dir):
    bills = jobs.bills(spark, os.path.join(data_dir, "sf0.01"))
    open_bills = BA.current_bills(bills).filter("unpaid_flag = 'Belum' AND student_id IS NOT NULL")
    want = sorted(map(tuple, open_bills.select("src_file", "src_row").collect()))
    assert sorted(map(tuple, M.arrears_risk_model(bills).select("src_file", "src_row").collect())) == want
