"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    code_compression,
    embeddings,
    html_text,
    mixing,
    near_duplicates,
    packing,
    quality,
    quality_classifier,
    repeated_text,
    tokens,
    toxicity,
    url_rules,
    whitening,
)
from tallyspark.llm.frames import join_null_safe, stored, table

SITE_RULES = (
    url_rules.site_rule("com", "/", url_rules.ALLOW),
    url_rules.site_rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.site_rule("www.example.com", "/en/", url_rules.ALLOW),
    url_rules.site_rule("net", "/es/", url_rules.BLOCK),
    url_rules.site_rule("net", "/fr/", url_rules.BLOCK),
)
LONG_DOCUMENT = 2048


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's url."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).select(
        "page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, name="text")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out from fitting."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = table(spark, root, "labels").filter(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality.judge_quality(stored(quality.measure_texts(docs).drop("text"), "quality"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"measured.{c}" for c in counts], "quality.base_failed", "quality.kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    plan = mixing.mix_plan(table(spark, root, "documents"), key="doc_id")
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(table(spark, root, "documents"), tokens.default_tokenizer("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the long-document limit."""
    counted = tokens.count_tokens(table(spark, root, "documents"), tokens.default_tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return embeddings.linked_vectors(table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, its size, and the one document of it to keep."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when passages of earlier documents are taken out."""
    return repeated_text.without_repeats(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out from fitting."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_classifier.train_quality(docs, table(spark, root, "labels").filter(~held_out))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_classifier.CUT).cast("int").alias("predicted")
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, how far it is from the vector, and the same summed over its label."""
    codes = code_compression.compress_vectors(table(spark, root, "embeddings"))
    total = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long")
    by_label = stored(codes.groupBy("label").agg(total.alias("label_error")), "label_errors")
    return join_null_safe(codes, by_label, "label").select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Up to eight whitened components of every embedding, one row for each."""
    return whitening.whiten_vectors(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
