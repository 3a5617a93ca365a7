"""Copies of bills and ledger in which persons can be followed but not recognised."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.fields import split_cell
from tallyspark.functions.text import name_key
from tallyspark.plans.bills import normalize_bills
from tallyspark.plans.ledger import kept_rows, ledger_expressions
from tallyspark.plans.register import clean_student_id
from tallyspark.rules import DEFAULT_BILL_RULES, DEFAULT_LEDGER_RULES, BillRules, LedgerRules

_WORD = r"[\p{L}\p{Nd}]"
HIDDEN = "***"


def pseudonym(secret: str, kind: str):
    """A function of a column that replaces each text by its keyed hash; null stays null.

    The hash runs in Python so that the secret is no literal of the query:
    literals appear in plans, and with them in logs.
    """
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest()

    @F.pandas_udf("string")
    def keyed_hash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest()[:32])

    return keyed_hash


def _pieces(text: Column) -> Column:
    """A text cut into words and single other characters."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD}+|[^\\p{{L}}\\p{{Nd}}]"), F.lit(0))


def _is_word(piece: Column) -> Column:
    return F.coalesce(piece.rlike(f"^{_WORD}"), F.lit(False))


# Copies the pieces outside of the found names; a name that overlaps the one before only extends it.
_HIDE = f"""
aggregate(
  found,
  struct(1 AS next, cast(array() AS array<string>) AS kept),
  (done, name) -> struct(
    greatest(done.next, name.start + name.size) AS next,
    if(name.start < done.next, done.kept, concat(done.kept, slice(pieces, done.next, name.start - done.next), array('{HIDDEN}'))) AS kept),
  done -> array_join(concat(done.kept, slice(pieces, done.next, size(pieces))), ''))
"""


def texts_without_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Those of ``texts`` (column ``text``) that hold a name, with the text to show instead in ``shown``.

    Names (column ``name``) are sought in any case, where no letter or digit
    adjoins them; names without a letter are not sought.  Every run of pieces
    of a text that is as long as some name is looked up among the names, so
    the work grows with the texts and not with texts times names.  Only the
    different lengths of names come to the driver: a few small numbers.
    """
    sought = (
        names.select(F.lower(F.trim("name")).alias("name"))
        .filter(F.col("name").rlike(r"\p{L}"))
        .distinct()
        .withColumn("size", F.size(_pieces(F.col("name"))))
    )
    sizes = sorted(row["size"] for row in sought.select("size").distinct().collect())
    cut = texts.filter(F.col("text").isNotNull()).select("text").distinct().withColumn("pieces", _pieces(F.col("text")))
    fitting = F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= F.size("pieces"))
    runs = cut.withColumn("size", F.explode(fitting)).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("pieces") - F.col("size") + 1))
    )
    before = F.get("pieces", F.col("start") - 2)
    after = F.get("pieces", F.col("start") + F.col("size") - 1)
    alone = runs.filter(~_is_word(before) & ~_is_word(after)).select(
        "text", "start", "size", F.lower(F.array_join(F.slice("pieces", F.col("start"), F.col("size")), "")).alias("name")
    )
    found = alone.join(sought, ["name", "size"], "left_semi").groupBy("text").agg(
        F.array_sort(F.collect_list(F.struct("start", "size"))).alias("found")
    )
    return found.withColumn("pieces", _pieces(F.col("text"))).select("text", F.expr(_HIDE).alias("shown"))


def pseudonymized_extract(
    raw_bills: DataFrame,
    raw_ledger: DataFrame,
    secret: str,
    bill_rules: BillRules = DEFAULT_BILL_RULES,
    ledger_rules: LedgerRules = DEFAULT_LEDGER_RULES,
) -> DataFrame:
    """Bills and ledger movements without names and student numbers.

    A person has the same pseudonym in both, by trimmed, upper-cased name,
    and again in every extract made with the same secret.  Movements that
    overflowed to the foundation stay with the holder they came from.
    """
    bills = normalize_bills(raw_bills.distinct(), bill_rules).select(
        F.lit("bill").alias("source"),
        "src_file",
        "src_row",
        F.col("student_name").alias("name"),
        clean_student_id(F.col("student_id")).alias("number"),
        "unit",
        F.col("category").alias("account"),
        F.col("bill_name").alias("text"),
        F.col("bill_date").alias("date"),
        F.col("total").alias("charged"),
        F.col("paid").alias("received"),
    )
    _, holder = split_cell(F.col("party_raw"))
    ledger = kept_rows(raw_ledger.distinct(), ledger_rules).select(*ledger_expressions(ledger_rules), holder.alias("name"))
    movements = ledger.select(
        F.lit("ledger").alias("source"),
        "src_file",
        "src_row",
        "name",
        F.lit(None).cast("string").alias("number"),
        "unit",
        F.col("account_code").alias("account"),
        F.col("description").alias("text"),
        F.col("txn_date").alias("date"),
        F.col("debit").alias("charged"),
        F.col("credit").alias("received"),
    )
    rows = bills.unionByName(movements)
    shown = rows.join(texts_without_names(rows, rows.select("name")), "text", "left")
    return shown.select(
        "source",
        "src_file",
        "src_row",
        pseudonym(secret, "person")(name_key(F.col("name"))).alias("person"),
        pseudonym(secret, "student")(F.col("number")).alias("student"),
        "unit",
        "account",
        F.coalesce("shown", "text").alias("text"),
        "date",
        "charged",
        "received",
    )
