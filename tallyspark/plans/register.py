"""The student register and what is joined to it: ledger holders and payment reminders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.format import format_date, format_rupiah
from tallyspark.functions.text import name_key, sum0
from tallyspark.functions.fields import fill_missing
from tallyspark.operators.relational import order_key
from tallyspark.plans.bill_analytics import current_bills
from tallyspark.rules import UNPAID_WORD


def clean_student_id(student_id: Column) -> Column:
    """A student number without the ``.0`` that spreadsheets add to numbers."""
    return F.regexp_replace(student_id, r"\.0$", "")


def student_register(bills: DataFrame) -> DataFrame:
    """One record per student number with name, unit, class and billing span.

    The name is the most frequent spelling after trimming, ties going to the
    first in byte order.  Unit and class come from the same bill: the latest
    one with a unit, by bill date (undated first) and source order.  Bills
    are first summed up per number and spelling, so a student with very many
    of them is no single task's work.
    """
    latest = F.struct("bill_date", "src_file", "src_row", "unit", "class_name")
    spellings = (
        bills.filter(F.col("student_id").isNotNull())
        .groupBy(clean_student_id(F.col("student_id")).alias("student_id"), F.trim("student_name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("unit").isNotNull(), latest)).alias("latest"),
            F.min("bill_date").alias("first_billed"),
            F.max("bill_date").alias("last_billed"),
        )
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), "name")))
    students = spellings.groupBy("student_id").agg(
        usual.alias("usual"),
        F.max("latest").alias("latest"),
        F.min("first_billed").alias("first_billed"),
        F.max("last_billed").alias("last_billed"),
    )
    return students.select(
        "student_id",
        F.col("usual.name").alias("student_name"),
        "latest.unit",
        "latest.class_name",
        "first_billed",
        "last_billed",
    )


def match_holders_to_students(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """Every ledger holder's name and unit with the students it may stand for.

    Students of the same name are candidates.  If some of them belong to the
    row's unit (no unit counting as one), the others are dropped.  One
    candidate is a match, several stay visible as ambiguous.  Movements are
    counted before the join, so it sees each name and unit once.
    """
    holders = (
        ledger.filter(F.col("holder_name").isNotNull())
        .groupBy(name_key(F.col("holder_name")).alias("name_key"), "unit")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    namesakes = (
        register.filter(F.col("student_name").isNotNull())
        .groupBy(name_key(F.col("student_name")).alias("name_key"))
        .agg(F.collect_list(F.struct("unit", "student_id")).alias("namesakes"))
    )
    linked = holders.join(namesakes, "name_key", "left")
    everyone = F.coalesce("namesakes", F.array().cast("array<struct<unit:string,student_id:string>>"))
    linked = linked.withColumn("everyone", everyone)
    linked = linked.withColumn("near", F.filter("everyone", lambda s: s["unit"].eqNullSafe(F.col("unit"))))
    kept = F.when(F.size("near") > 0, F.col("near")).otherwise(F.col("everyone"))
    linked = linked.withColumn("candidates", F.array_sort(F.transform(kept, lambda s: s["student_id"])))
    found = F.size("candidates")
    return linked.select(
        "name_key",
        "unit",
        "movements",
        F.when(found == 1, "matched").when(found > 1, "ambiguous").otherwise("unmatched").alias("status"),
        F.when(found == 1, F.get("candidates", F.lit(0))).alias("student_id"),
        "candidates",
    )


def arrears_reminders(bills: DataFrame) -> DataFrame:
    """A payment reminder for every student whose open bills add up to more than 0.

    Bills are taken in their current state, so one that a later workbook
    settles is not named.  The message lists all open bills, by student name,
    month and source order, and states the total in whole rupiah.  Name,
    class and unit are those of the first open bill.
    """
    current = current_bills(bills.withColumn("student_id", clean_student_id(F.col("student_id"))))
    unpaid = current.filter((F.col("unpaid_flag") == UNPAID_WORD) & F.col("student_id").isNotNull())
    place = order_key("student_name", "month_order", "src_file", "src_row", nulls_last_cols=("student_name", "month_order"))
    shown = F.struct("bill_name", "due_date", "outstanding", "student_name", "class_name", "unit")
    students = unpaid.groupBy("student_id").agg(
        sum0("outstanding").alias("outstanding"),
        F.count(F.lit(1)).alias("open_bills"),
        F.min("due_date").alias("first_due"),
        F.array_sort(F.collect_list(F.struct(place.alias("place"), shown.alias("bill")))).alias("lines"),
    )
    owing = students.filter(F.col("outstanding") > 0).withColumn("first", F.get("lines", F.lit(0))["bill"])

    def line(entry: Column) -> Column:
        due = F.concat(F.lit(", jatuh tempo "), format_date(entry["bill"]["due_date"]))
        return F.concat(
            F.lit("- "),
            fill_missing(entry["bill"]["bill_name"], "Tagihan tanpa nama"),
            F.lit(": Rp"),
            format_rupiah(F.coalesce(entry["bill"]["outstanding"], F.lit(0))),
            fill_missing(due, ""),
        )

    message = F.concat_ws(
        "\n",
        F.concat(F.lit("Yth. orang tua/wali dari "), fill_missing(F.col("first.student_name"), "siswa"), F.lit(" (NIS "), F.col("student_id"), F.lit("),")),
        F.lit("tagihan berikut belum dibayar:"),
        F.transform("lines", line),
        F.concat(F.lit("Jumlah: Rp"), format_rupiah(F.col("outstanding"))),
    )
    return owing.select(
        "student_id",
        "first.student_name",
        "first.unit",
        fill_missing(F.col("first.class_name"), " ").alias("class_name"),
        "open_bills",
        "first_due",
        "outstanding",
        message.alias("message"),
    )
