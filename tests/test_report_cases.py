"""Report semantics on small invented tables."""

import datetime as dt
from decimal import Decimal

from tallyspark.plans import bill_analytics as BA
from tallyspark.plans import bills as B
from tallyspark.plans import ledger as L
from tests.rows import bill, bill_rows, ledger_rows, move


def bills_of(spark, rows):
    return B.normalize_bills(bill_rows(spark, rows))


def ledger_of(spark, rows):
    return L.normalize_ledger(ledger_rows(spark, rows))


def test_normalize_keeps_every_row_including_repeats(spark):
    rows = [bill(1), bill(1), bill(2, total_raw="-", tags=None)]
    assert bills_of(spark, rows).count() == 3


def test_a_group_of_null_amounts_sums_to_zero(spark):
    rows = [bill(1, outstanding_raw="-"), bill(2, outstanding_raw=None)]
    got = B.arrears_ranking(bills_of(spark, rows)).collect()
    assert [(r.student_id, r.outstanding) for r in got] == [("100", Decimal("0.00"))]


def test_summary_placeholders(spark):
    no_due = B.bill_summary(bills_of(spark, [bill(1, due_date_raw="-")])).first()
    assert (no_due.first_due, no_due.last_due, no_due.last_payment) == ("Data tidak tersedia",) * 3
    no_pay = B.bill_summary(bills_of(spark, [bill(1)])).first()
    assert (no_pay.first_due, no_pay.last_due, no_pay.last_payment) == (
        "11-07-2024", "11-07-2024", "Data tidak tersedia",
    )
    empty = B.bill_summary(bills_of(spark, [bill(1)]), units=[]).first()
    assert empty.bill_count == 0 and empty.paid == 0 and empty.first_due == "Data tidak tersedia"


def test_arrears_follow_the_flag_not_the_amount(spark):
    rows = [bill(1, unpaid_flag=None, paid_flag="Lunas"), bill(2, student_id="200")]
    got = B.arrears_ranking(bills_of(spark, rows)).collect()
    assert [r.student_id for r in got] == ["200"]


def test_first_unpaid_row_without_class_gives_one_space(spark):
    rows = [
        bill(1, tags="SDIT", bill_name="SPP BULAN JULI"),
        bill(2, tags="SDIT, 2b", bill_name="SPP BULAN AGUSTUS"),
    ]
    got = B.student_arrears_summary(bills_of(spark, rows)).first()
    assert got.class_name == " " and got.outstanding == Decimal("200000.00")


def test_arrears_lines_sum_to_the_summary(spark):
    rows = [bill(i, student_id=str(100 + i % 3), bill_name=n) for i, n in enumerate(
        ["SPP BULAN JULI", "SPP BULAN MEI", "JEMPUTAN JULI", "BIAYA PANGKAL", "SPP BULAN JUNI", "INFAQ"] * 3
    )]
    df = bills_of(spark, rows)
    lines = {}
    for r in B.student_arrears_lines(df).collect():
        lines[r.student_id] = lines.get(r.student_id, 0) + r.outstanding
    summary = {r.student_id: r.outstanding for r in B.student_arrears_summary(df).collect()}
    assert lines == summary


def test_search_is_literal(spark):
    rows = [bill(1, student_name="A.n.i"), bill(2, student_name="Budi", student_id="1%0")]
    df = bills_of(spark, rows)
    assert {r.student_name for r in B.student_search(df, ".n.").collect()} == {"A.n.i"}
    assert {r.student_name for r in B.student_search(df, "%").collect()} == {"Budi"}
    assert B.student_search(df, "").count() == 0
    assert {r.student_name for r in B.student_search(df, "ANI").collect()} == set()


def test_period_includes_a_movement_late_on_the_end_date(spark):
    rows = [move(1, txn_raw="31-07-2024 23:59"), move(2, txn_raw="01-08-2024 00:00")]
    got = L.account_totals(ledger_of(spark, rows), start="2024-07-01", end="2024-07-31").collect()
    assert [r.credit for r in got] == [Decimal("100000.00")]


def test_descriptions_are_kept_per_unit_but_movements_match_on_description(spark):
    tkae = "4102, \nPENDAPATAN SPP TKIT MELATI"
    rows = [
        move(1, description_raw="Koreksi, a", account_raw=tkae, credit_raw="100"),
        move(2, description_raw="Koreksi, b", credit_raw="-40"),
    ]
    led = ledger_of(spark, rows)
    adt = L.account_description_totals(led).collect()
    assert [(r.description, r.unit, r.credit) for r in adt] == [("Koreksi", "TKAE", Decimal("100.00"))]
    stmt = L.revenue_statement(led).collect()
    assert [r.txn_date for r in stmt] == ["05-07-2024", "05-07-2024", "Total"]
    assert stmt[-1].credit == Decimal("60.00")


def test_no_movements_means_no_revenue_statement_but_a_minimart_total(spark):
    led = ledger_of(spark, [move(1)])
    assert L.revenue_statement(led, units=["PKBM"]).count() == 0
    mm = L.minimart_statement(led).collect()
    assert len(mm) == 1 and mm[0].txn_date == "Total" and mm[0].debit == 0 and mm[0].credit == 0


def test_a_malformed_time_rejects_its_whole_workbook(spark):
    rows = [
        move(1, src_file="a.xlsx"),
        move(2, src_file="a.xlsx", txn_raw="2024-07-05 08:15"),
        move(3, src_file="b.xlsx"),
        move(4, src_file="b.xlsx", txn_raw=None),
    ]
    raw = ledger_rows(spark, rows)
    assert sorted(r.src_row for r in L.normalize_ledger(raw).collect()) == [3, 4]
    rej = L.ledger_rejected_files(raw).collect()
    assert [(r.src_file, r.bad_rows, r.first_bad_row, r.total_rows) for r in rej] == [("a.xlsx", 1, 2, 2)]


def test_zero_credit_gives_null_shares(spark):
    led = ledger_of(spark, [move(1, credit_raw="0")])
    got = L.unit_revenue_share(led).first()
    assert got.pct is None and got.label is None


def test_running_balance_ends_at_the_holder_total(spark):
    rows = [move(i, txn_raw=f"{1 + i % 9:02d}-07-2024 08:00", credit_raw=str(10 * i), debit_raw=str(i)) for i in range(30)]
    got = L.holder_running_balance(ledger_of(spark, rows)).orderBy("seq").collect()
    assert got[-1].balance == sum(10 * i - i for i in range(30))
    assert [r.seq for r in got] == list(range(1, 31))


def test_current_bills_takes_the_newest_workbook(spark):
    older = bill(1, src_file="tagihan_202407_sdit_000.xls")
    newer = bill(5, src_file="tagihan_202408_sdit_000.xls", paid_flag="Lunas", unpaid_flag=None, outstanding_raw="0")
    df = bills_of(spark, [older, older, newer])
    got = BA.current_bills(df).collect()
    assert [(r.src_file, r.src_row) for r in got] == [("tagihan_202408_sdit_000.xls", 5)]
    again = BA.current_bills(BA.current_bills(df)).collect()
    assert got == again


def test_aging_buckets(spark):
    dues = ["2025-06-30", "2025-06-01", "2025-05-01", "2025-04-01", "2025-01-01", "-"]
    rows = [bill(i, due_date_raw=d) for i, d in enumerate(dues)]
    got = {r.bucket: r.bills for r in BA.arrears_aging(bills_of(spark, rows), dt.date(2025, 6, 30)).collect()}
    assert got == {"not due": 1, "1-30": 1, "31-60": 1, "61-90": 1, "over 90": 1, "no due date": 1}


def test_status_problems_in_order(spark):
    rows = [
        bill(1, paid_flag=None, unpaid_flag=None),
        bill(2, paid_flag="Lunas", unpaid_flag="Belum", outstanding_raw="5", paid_raw="0", total_raw="5"),
        bill(3, outstanding_raw="0", paid_raw="0", total_raw="0"),
        bill(4, paid_raw="10", outstanding_raw="10", total_raw="30"),
        bill(5),
    ]
    got = {r.src_row: r.problems for r in BA.bill_status_mismatch(bills_of(spark, rows)).collect()}
    assert got == {
        1: ["flag missing"],
        2: ["both flags", "settled with balance"],
        3: ["unpaid without balance"],
        4: ["amounts disagree"],
    }
