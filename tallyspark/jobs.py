"""Job entry points: each takes a session and a data root and returns a DataFrame.

A data root is a folder holding the ``bill_export``, ``ledger_export`` and
``export_workbooks`` Parquet datasets.  Every job reads the whole tables it
needs and runs its report with the report's default parameters.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import bill_analytics as BA
from tallyspark.plans import bill_history as H
from tallyspark.plans import bills as B
from tallyspark.plans import cross as X
from tallyspark.plans import dashboards as D
from tallyspark.plans import fees as FE
from tallyspark.plans import identity as I
from tallyspark.plans import ledger as L
from tallyspark.plans import ledger_books as LB
from tallyspark.plans import ledger_sketches as LS
from tallyspark.plans import models as M
from tallyspark.plans import payment_matches as PM
from tallyspark.plans import pseudonyms as PS
from tallyspark.plans import quality as Q
from tallyspark.plans import refresh as RF
from tallyspark.plans import register as R
from tallyspark.sources import export as E
from tallyspark.sources import workbooks as W
from tallyspark.session import work_dir
from tallyspark.sources.keyed import KeyedTable
from tallyspark.sources.tables import BILL_EXPORT, EXPORT_WORKBOOKS, LEDGER_EXPORT, read_table, written


def bills(spark: SparkSession, root: str) -> DataFrame:
    return B.normalize_bills(read_table(spark, root, BILL_EXPORT))


def written_report(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a result as table ``name`` of a folder, by default a new one, and return the table."""
    return written(df, f"{(out_dir or work_dir(df.sparkSession, 'tables')).rstrip('/')}/{name}")


def normalize_bills(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the normalized bills as a table and return it."""
    return written_report(bills(spark, root), "bills", out_dir)


def bill_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_summary(bills(spark, root))


def bill_period_series(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_period_series(bills(spark, root))


def bill_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_category_totals(bills(spark, root))


def bill_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_category_breakdown(bills(spark, root))


def bill_status_roster(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_status_roster(bills(spark, root))


def arrears_ranking(spark: SparkSession, root: str) -> DataFrame:
    return B.arrears_ranking(bills(spark, root))


def student_arrears_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.student_arrears_summary(bills(spark, root))


def student_arrears_lines(spark: SparkSession, root: str) -> DataFrame:
    return B.student_arrears_lines(bills(spark, root))


# The search text used when none is given; the report takes any text.
DEFAULT_SEARCH_TEXT = "0"


def student_search(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    return B.student_search(bills(spark, root), text)


def student_recap(spark: SparkSession, root: str) -> DataFrame:
    return B.student_recap(bills(spark, root))


def bill_selector_values(spark: SparkSession, root: str) -> DataFrame:
    return B.bill_selector_values(bills(spark, root))


def bills_by_academic_year(spark: SparkSession, root: str) -> DataFrame:
    return B.bills_by_academic_year(bills(spark, root))


def bill_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BILL_EXPORT)


def _bill_report(report):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(bills(spark, root))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


namesake_students = _bill_report(BA.namesake_students)
student_name_variants = _bill_report(BA.student_name_variants)
collection_rate_by_unit = _bill_report(BA.collection_rate_by_unit)
arrears_aging = _bill_report(BA.arrears_aging)
payment_delay_by_unit = _bill_report(BA.payment_delay_by_unit)
top_debtors_per_unit = _bill_report(BA.top_debtors_per_unit)
class_arrears = _bill_report(BA.class_arrears)
approx_arrears_quantiles = _bill_report(BA.approx_arrears_quantiles)
student_identity_clusters = _bill_report(I.student_identity_clusters)
arrears_risk_model = _bill_report(M.arrears_risk_model)
collections_by_payment_month = _bill_report(BA.collections_by_payment_month)
consecutive_unpaid_months = _bill_report(BA.consecutive_unpaid_months)


def bill_status_mismatch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set bills aside whose flags contradict their amounts: writes and returns the quarantine table."""
    return written_report(BA.bill_status_mismatch(bills(spark, root)), "quarantined_bills", out_dir)


def current_bills(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the exported bills into the table ``current_bills`` of a folder and return its current rows.

    The table is made if the folder has none.  Later runs into the same
    folder replace only the parts whose bills they hold.
    """
    folder = (out_dir or work_dir(spark, "tables")).rstrip("/")
    return BA.update_current_bills(bills(spark, root), KeyedTable(spark, f"{folder}/current_bills", BA.BILL_KEY))


def bill_state_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add all exported bills to the history kept in a folder, by default a new one, and return the history."""
    return H.record_bill_history(bills(spark, root), (out_dir or work_dir(spark, "tables")).rstrip("/"))


def bill_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return Q.bill_parse_failures(bill_raw(spark, root))


def ledger_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEDGER_EXPORT)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.normalize_ledger(ledger_raw(spark, root))


def normalize_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the normalized ledger and the list of rejected workbooks as tables; return the ledger."""
    out_dir = out_dir or work_dir(spark, "tables")
    written_report(L.ledger_rejected_files(ledger_raw(spark, root)), "rejected_workbooks", out_dir)
    return written_report(ledger(spark, root), "ledger", out_dir)


def ledger_rejected_files(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_rejected_files(ledger_raw(spark, root))


def ledger_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_parse_failures(ledger_raw(spark, root))


def _ledger_report(report):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(ledger(spark, root))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


ledger_period = _ledger_report(L.ledger_period)
unit_revenue_share = _ledger_report(L.unit_revenue_share)
account_totals = _ledger_report(L.account_totals)
account_totals_display = _ledger_report(L.account_totals_display)
account_description_totals = _ledger_report(L.account_description_totals)
revenue_statement = _ledger_report(L.revenue_statement)
minimart_statement = _ledger_report(L.minimart_statement)
ledger_selector_values = _ledger_report(L.ledger_selector_values)
ledger_category_totals = _ledger_report(L.ledger_category_totals)
daily_unit_revenue = _ledger_report(L.daily_unit_revenue)
monthly_account_revenue = _ledger_report(L.monthly_account_revenue)
holder_running_balance = _ledger_report(L.holder_running_balance)
minimart_daily_sales = _ledger_report(L.minimart_daily_sales)
overflow_transfers = _ledger_report(L.overflow_transfers)
unusual_movements = _ledger_report(L.unusual_movements)
student_wallet_summary = _ledger_report(L.student_wallet_summary)
monthly_unit_revenue_share = _ledger_report(L.monthly_unit_revenue_share)
approx_distinct_payers = _ledger_report(LS.approx_distinct_payers)
heavy_hitter_parties = _ledger_report(LS.heavy_hitter_parties)
monthly_revenue_forecast = _ledger_report(M.monthly_revenue_forecast)


def unique_movements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every movement once, however often it was exported, as a table and return it."""
    return written_report(L.unique_movements(ledger(spark, root)), "movements", out_dir)


def export_repeat_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.export_repeat_summary(bill_raw(spark, root), ledger_raw(spark, root))


def bill_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return X.bill_ledger_reconciliation(bills(spark, root), ledger(spark, root))


def payment_allocation_fifo(spark: SparkSession, root: str) -> DataFrame:
    return X.payment_allocation_fifo(bills(spark, root), movements(spark, root))


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_WORKBOOKS)


def ingest_bill_workbooks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows of all readable bill workbooks as a table and return it."""
    return written_report(W.ingest_bill_workbooks(uploads(spark, root)), "bill_rows", out_dir)


def ingest_ledger_workbooks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows of all readable ledger workbooks as a table and return it."""
    return written_report(W.ingest_ledger_workbooks(uploads(spark, root)), "ledger_rows", out_dir)


def workbook_rejects(spark: SparkSession, root: str) -> DataFrame:
    return W.workbook_rejects(uploads(spark, root))


def ledger_span(ledger_df: DataFrame):
    """Earliest and latest movement date, the default statement period."""
    row = ledger_df.agg(F.min("txn_date").alias("s"), F.max("txn_date").alias("e")).first()
    return row["s"], row["e"]


def statement_period(ledger_df: DataFrame, start, end):
    """The given period, open ends filled from the ledger's span; nulls if the ledger has no date."""
    if start is None or end is None:
        first, last = ledger_span(ledger_df)
        start, end = start or first, end or last
    return start, end


def export_revenue_statement(
    spark: SparkSession, root: str, start=None, end=None, out_dir: str | None = None
) -> DataFrame:
    """Write the revenue statement for a period as one CSV file; return its lines.

    Without a period the whole span of the ledger is used.
    """
    led = ledger(spark, root)
    start, end = statement_period(led, start, end)
    lines = E.revenue_statement_lines(L.revenue_statement(led, start=start, end=end), start, end)
    E.write_single_csv(
        lines, out_dir or work_dir(spark, "statements"), E.statement_file_name("Pendapatan", start, end)
    )
    return lines


def export_minimart_statement(
    spark: SparkSession, root: str, start=None, end=None, out_dir: str | None = None
) -> DataFrame:
    """Write the minimart statement for a period as one CSV file; return its lines."""
    led = ledger(spark, root)
    start, end = statement_period(led, start, end)
    lines = E.minimart_statement_lines(L.minimart_statement(led, start=start, end=end), start, end)
    E.write_single_csv(
        lines,
        out_dir or work_dir(spark, "statements"),
        E.statement_file_name("Transaksi Minimart", start, end),
    )
    return lines


def bills_dashboard_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return D.bills_dashboard_batch(spark, bill_raw(spark, root), out_dir or work_dir(spark, "bills-dashboard"))


def ledger_dashboard_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return D.ledger_dashboard_batch(
        spark, ledger_raw(spark, root), out_dir or work_dir(spark, "ledger-dashboard")
    )


def student_statement_of_account(spark: SparkSession, root: str) -> DataFrame:
    return X.student_statement_of_account(bills(spark, root), movements(spark, root))


def student_register(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one clean record per student number as a table and return it."""
    return written_report(R.student_register(bills(spark, root)), "student_register", out_dir)


def match_holders_to_students(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the links between ledger holders and student numbers as a table and return it."""
    links = R.match_holders_to_students(ledger(spark, root), R.student_register(bills(spark, root)))
    return written_report(links, "holder_links", out_dir)


arrears_reminders = _bill_report(R.arrears_reminders)


def movements(spark: SparkSession, root: str) -> DataFrame:
    return LB.distinct_movements(ledger_raw(spark, root))


def double_tuition_payments(spark: SparkSession, root: str) -> DataFrame:
    return LB.double_tuition_payments(movements(spark, root))


def account_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    return LB.account_trial_balance(movements(spark, root))


def billing_and_revenue(spark: SparkSession, root: str) -> DataFrame:
    return RF.billing_and_revenue(BA.current_bills(bills(spark, root)), movements(spark, root))


def finance_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and publish all finance tables from the uploaded workbooks; return billing and revenue per month."""
    return RF.finance_refresh(uploads(spark, root), out_dir or work_dir(spark, "finance"))


def export_bill_category_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the bill category report as one CSV file and return its lines."""
    exported = bills(spark, root)
    lines = E.category_report_lines(B.bill_category_totals(exported), B.bill_category_breakdown(exported))
    E.write_single_csv(lines, out_dir or work_dir(spark, "statements"), "Rekap Tagihan per Kategori")
    return lines


def written_with_review(
    df: DataFrame, name: str, to_review, review_name: str, out_dir: str | None
) -> DataFrame:
    """Write a result as table ``name``, and what ``to_review`` selects from it as another beside it."""
    out_dir = out_dir or work_dir(df.sparkSession, "tables")
    table = written_report(df, name, out_dir)
    written_report(to_review(table), review_name, out_dir)
    return table


def payment_register(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every payment as table ``payments`` and those without a readable date as ``undated_payments``."""
    register = FE.payment_register(bill_raw(spark, root))
    return written_with_review(register, "payments", FE.undated_payments, "undated_payments", out_dir)


earned_income = _bill_report(FE.earned_income)
tuition_card = _bill_report(FE.tuition_card)


def month_end_close(spark: SparkSession, root: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Write the closed months as table ``closed_months`` and the late movements as ``adjustments``."""
    out_dir = out_dir or work_dir(spark, "tables")
    closing = written(LB.closing_movements(ledger_raw(spark, root), days), work_dir(spark, "closing-movements"))
    written_report(closing.filter("late").drop("late"), "adjustments", out_dir)
    return written_report(LB.month_end_close(closing), "closed_months", out_dir)


def reconcile_tuition_payments(
    spark: SparkSession, root: str, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Write payments with their credits as table ``tuition_matches`` and both kinds of leftovers as ``unmatched_tuition``."""
    matches = PM.reconcile_tuition_payments(bills(spark, root), movements(spark, root), days)
    return written_with_review(
        matches, "tuition_matches", lambda m: m.filter("status <> 'matched'"), "unmatched_tuition", out_dir
    )


def pseudonymized_extract(
    spark: SparkSession, root: str, secret: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write bills and ledger without names as table ``extract`` and return it.

    The secret is taken from the environment variable ``PSEUDONYM_SECRET`` if
    not given.  Without either a new one is drawn and forgotten, and the
    pseudonyms of this extract match no other.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    return written_report(PS.pseudonymized_extract(bill_raw(spark, root), ledger_raw(spark, root), secret), "extract", out_dir)
