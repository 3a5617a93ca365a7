"""Payments and their credits, month closes, earned fees, tuition cards and extracts without names."""

import os
import random
import re

import pytest

from tallyspark import jobs
from tallyspark.plans import fees
from tallyspark.plans import ledger_books as LB
from tallyspark.plans.bills import normalize_bills
from tallyspark.plans.payment_matches import reconcile_tuition_payments
from tallyspark.plans.pseudonyms import pseudonymized_extract, texts_without_names
from tests.compare import normalized
from tests.rows import bill, bill_rows, ledger_rows, move


def test_payment_cells_are_split_into_single_payments(spark):
    # Made-up payment cells: two instalments, impossible date and time, nothing, a lone word.
    cells = ["Tunai 05-07-2024 08:15, - ,Transfer Bank 31-02-2024 25:10", "-", None, " , ", "Tunai", "06-07-2024 9:05"]
    raw = bill_rows(spark, [bill(i, bill_name=f"SPP {i}", payment_raw=c, paid_raw="70,000") for i, c in enumerate(cells)])
    register = fees.payment_register(raw.union(raw))
    got = [
        (r.src_row, r.payment_no, r.method, r.paid_on and r.paid_on.isoformat(), r.paid_at, r.amount and int(r.amount))
        for r in register.orderBy("src_row", "payment_no").collect()
    ]
    assert got == [
        (0, 1, "Tunai", "2024-07-05", "08:15", None),
        (0, 2, "Transfer Bank", None, None, None),
        (4, 1, "Tunai", None, None, 70000),
        (5, 1, None, "2024-07-06", None, 70000),
    ]
    assert fees.undated_payments(register).count() == 2


def test_yearly_fee_is_earned_until_june(spark):
    yearly = bill(1, bill_name="BIAYA KEGIATAN SATU TAHUN", bill_date_raw="2024-04-20", total_raw="100")
    undated = bill(2, bill_name="INFAQ", bill_date_raw=None, total_raw="50")
    income = fees.earned_income(normalize_bills(bill_rows(spark, [yearly, undated, bill(3, bill_name="X", total_raw=None)])))
    got = [(r.month, str(r.billed), str(r.earned), None if r.deferred is None else str(r.deferred)) for r in income.orderBy("month").collect()]
    assert got == [
        (None, "50.00", "50.00", None),
        ("2024-04", "100.00", "33.33", "66.67"),
        ("2024-05", "0.00", "33.33", "33.34"),
        ("2024-06", "0.00", "33.34", "0.00"),
    ]


def test_fees_add_up_and_nothing_is_deferred_in_june(spark, data_dir):
    rows = jobs.earned_income(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert sum(r.billed for r in rows) == sum(r.earned for r in rows) > 0
    assert {r.deferred for r in rows if (r.month or "").endswith("-06")} == {0}


def closed(spark, rows):
    return {r.month: r.asDict() for r in LB.month_end_close(LB.closing_movements(ledger_rows(spark, rows))).collect()}


def test_later_exports_change_only_late_figures(spark):
    files = [f"mutasi_saldo_{day}_000.xlsx" for day in ("20240712", "20240807", "20240808", "20241399")]
    on_time = [move(i, src_file=f, description_raw=f"SPP {i}, ref") for i, f in enumerate(files) if f != files[2]]
    again = [move(9, src_file=files[2], description_raw="SPP 0, ref")]
    before = closed(spark, on_time)["2024-07"]
    assert (before["movements"], before["late_movements"], int(before["credit"])) == (3, 0, 300000)
    assert closed(spark, on_time + again)["2024-07"] == before
    late = closed(spark, [*on_time, *again, move(5, src_file=files[2], txn_raw="31-07-2024 10:00")])["2024-07"]
    assert (late["late_movements"], int(late["late_credit"])) == (1, 100000)
    assert {k: v for k, v in late.items() if "late" not in k} == {k: v for k, v in before.items() if "late" not in k}


def matched_in_turn(payments, credits, days):
    """Each payment in turn takes the first unused credit near it."""
    unused, pairs = sorted(credits), set()
    for day, row in sorted(payments):
        taken = next((c for c in unused if abs(c[0] - day) <= days), None)
        if taken:
            unused.remove(taken)
        pairs.add((row, taken and taken[1]))
    return pairs | {(None, row) for _, row in unused}


@pytest.mark.parametrize("seed", range(3))
def test_crowded_payments_take_credits_in_turn(spark, seed):
    rng = random.Random(seed)
    payments = [(rng.randint(1, 28), i) for i in range(60)]
    credits = [(rng.randint(1, 28), i) for i in range(rng.choice([30, 60, 90]))]
    bills = [
        bill(i, bill_name=f"SPP {i}", student_name=rng.choice(["Ani", "ANI "]), paid_raw="100,000", payment_raw=f"Tunai {d:02d}-07-2024")
        for d, i in payments
    ]
    moves = [move(i, txn_raw=f"{d}-07-2024 08:00", description_raw=f"SPP {i}, ref") for d, i in credits]
    for days in (0, 3):
        got = reconcile_tuition_payments(
            normalize_bills(bill_rows(spark, bills)), LB.distinct_movements(ledger_rows(spark, moves)), days
        ).collect()
        assert {(r.bill_row, r.ledger_row) for r in got} == matched_in_turn(payments, credits, days)
        assert len(got) == len({(r.bill_row, r.ledger_row) for r in got})


def test_matches_without_payments_or_credits(spark):
    nothing, one = normalize_bills(bill_rows(spark, [])), LB.distinct_movements(ledger_rows(spark, [move(1)]))
    assert [r.status for r in reconcile_tuition_payments(nothing, one).collect()] == ["no bill"]
    paid = normalize_bills(bill_rows(spark, [bill(1, paid_raw="5", payment_raw="Tunai 01-07-2024")]))
    assert [r.status for r in reconcile_tuition_payments(paid, one.limit(0)).collect()] == ["no credit"]


def test_card_tells_settled_months_from_months_without_a_bill(spark):
    rows = [
        bill(1, student_id="100.0", outstanding_raw="0", unpaid_flag=None),
        bill(2, bill_name="SPP Bulan Mei", bill_date_raw="2025-05-01"),
        bill(3, bill_name="SPP SUSULAN", bill_date_raw="2024-09-03"),
        bill(4, student_id=None),
    ]
    (card,) = fees.tuition_card(normalize_bills(bill_rows(spark, rows))).collect()
    months = {m: int(card[m]) for m in fees.CARD_MONTHS if card[m] is not None}
    assert (card.student_id, card.bills, int(card.outstanding)) == ("100", 3, 200000)
    assert months == {"jul": 0, "sep": 100000, "may": 100000}


def hidden_by_search(text, names):
    """Every stretch covered by names, found by trying each name at each place."""
    covered = []
    for name in {n.strip().lower() for n in names if n and re.search(r"[^\W\d_]", n)}:
        for i in range(len(text) - len(name) + 1):
            near = text[i - 1 : i] + text[i + len(name) : i + len(name) + 1]
            if text[i : i + len(name)].lower() == name and not any(c.isalnum() for c in near):
                covered.append((i, i + len(name)))
    out, end = "", 0
    for start, stop in sorted(covered):
        if start >= end:
            out += text[end:start] + "***"
        end = max(end, stop)
    return out + text[end:]


def test_names_are_hidden_as_by_a_plain_search(spark):
    # Made-up names and texts, with overlapping names, punctuation at their ends and names inside words.
    names = ["Ani", "ani Budi ", "Budi Citra", "Hj. Wirda, S.Pd", "(Eko)", "12", None, "", "Élan"]
    texts = [
        "Bayar ani budi citra, Anita", "ANI", "hj. wirda, s.pd.", "x(Eko) (eko)", "12 Ani12 ani-ani", "", "élan Ani  Ani", "tanpa nama"
    ]
    rng = random.Random(4)
    parts = ["Ani", "budi", "Citra", " ", " ", ",", "(", "Eko", ")", "12"]
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(60)]
    text_rows, name_rows = spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.text: r.shown for r in texts_without_names(text_rows, name_rows).collect()}
    assert {t: got.get(t, t) for t in texts} == {t: hidden_by_search(t, names) for t in texts}
    assert texts_without_names(text_rows, name_rows.limit(0)).count() == 0


def test_persons_can_be_followed_with_the_same_secret_only(spark):
    bills = bill_rows(spark, [bill(1, bill_name="SPP ani"), bill(1, bill_name="SPP ani"), bill(2, student_name=None, student_id="100.0")])
    moves = ledger_rows(spark, [move(1, party_raw="Kasir, \nANI ", description_raw="overflow Ani, ref")])
    rows = pseudonymized_extract(bills, moves, "made-up secret").orderBy("source", "src_row")
    first, unnamed, moved = rows.collect()
    assert first.person == moved.person and unnamed.person is None
    assert first.student == unnamed.student and moved.student is None
    assert (first.text, moved.text) == ("SPP ***", "overflow ***")
    assert normalized(rows.collect()) == normalized(pseudonymized_extract(bills, moves, "made-up secret").collect())
    assert pseudonymized_extract(bills, moves, "another").filter("source = 'ledger'").first().person != moved.person
    assert "made-up secret" not in rows._jdf.queryExecution().toString()


def test_extract_holds_every_row_once_and_no_name(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    rows = jobs.pseudonymized_extract(spark, root, out_dir=scratch)
    kept = jobs.bills(spark, root).distinct().count() + jobs.ledger(spark, root).distinct().count()
    assert rows.count() == kept == rows.select("source", "src_file", "src_row").distinct().count()
    names = {r[0] for r in jobs.bills(spark, root).select("student_name").distinct().collect()}
    texts = {r.text for r in rows.select("text").distinct().collect() if r.text}
    assert texts and all(hidden_by_search(t, names) == t for t in texts)
