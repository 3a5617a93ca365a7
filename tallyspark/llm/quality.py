"""Quality rules on whole texts: repetition counts and divergence from language references.

Each text gives two histograms, one of character classes and one of its
language's commonest function words.  The references are the same histograms
summed over all documents of that language.  A text whose Jensen-Shannon
distance from a reference exceeds the limit is rejected; texts too short for
a histogram to mean anything are not judged by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import free_name, let, stored, words

# Frequent function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
N_COMMON = 12
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 50
    max_repeat_percent: int = 50
    #: Words a text needs before its character classes, or its common words, are compared.
    min_words_chars: int = 50
    min_words_common: int = 150
    max_char_distance: float = 0.3
    max_common_distance: float = 0.275


def repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by their hash, which makes repeated ones neighbours,
    and keep their position beside it.
    """
    n = F.size(w)
    three = F.arrays_zip(w, F.slice(w, F.lit(2), n), F.slice(w, F.lit(3), n))
    keys = F.transform(three, lambda x, i: F.struct(F.xxhash64(x).alias("h"), i.alias("i")))
    return F.when(n >= 3, let(F.sort_array(F.slice(keys, F.lit(1), n - 2)), _spread)).otherwise(0)


def _spread(keys: Column) -> Column:
    """Number of distinct words under the windows whose sorted key has a neighbour with the same hash."""
    equal = F.zip_with(
        keys, F.slice(keys, F.lit(2), F.size(keys)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    starts = F.flatten(F.array_compact(equal))
    return F.size(F.array_distinct(F.flatten(F.transform(F.array_distinct(starts), lambda p: F.array(p, p + 1, p + 2)))))


def measure_texts(docs: DataFrame, text: str = "text", lang: str = "lang", name: str = "measured") -> DataFrame:
    """``docs`` with a struct column of counts and histograms of each whole text (null: no words)."""
    name, w = free_name(docs, name), free_name(docs, "words_of_text")
    t = F.coalesce(F.col(text), F.lit(""))
    common = F.coalesce(
        *[F.when(F.col(lang) == code, F.lit(listed)) for code, listed in COMMON_WORDS.items()],
        F.lit([]).cast("array<string>"),
    )
    with_words = docs.withColumn(w, words(F.col(text)))
    n = F.size(w)
    lines = F.filter(F.split(t, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    chars = F.length(F.array_join(w, ""))
    symbols, upper = F.regexp_count(t, F.lit(SYMBOLS)), F.regexp_count(t, F.lit(r"\p{Lu}"))
    digits, marks = F.regexp_count(t, F.lit("[0-9]")), F.regexp_count(t, F.lit("[!?]"))
    spaces = F.length(t) - chars
    others = [F.size(F.array_remove(w, F.coalesce(F.get(common, F.lit(i)), F.lit("")))) for i in range(N_COMMON)]
    listed = F.array(*[(n - k).cast("long") for k in others])
    return with_words.withColumn(
        name,
        F.struct(
            n.cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col(w)).cast("long").alias("n_repeat_words"),
            F.array(
                *[c.cast("long") for c in (upper, digits, marks, symbols, spaces)],
                F.greatest(F.lit(0), chars - upper - digits - marks - symbols).cast("long"),
            ).alias("chars"),
            listed.alias("common"),
        ),
    ).drop(w)


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as arrays of counts."""

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def divergence(sums: Column) -> Column:
        terms = F.zip_with(
            counts,
            reference,
            lambda a, b: let(
                F.struct((a / sums["a"]).alias("p"), (b / sums["b"]).alias("q")),
                lambda x: part(x["p"], (x["p"] + x["q"]) / 2) + part(x["q"], (x["p"] + x["q"]) / 2),
            ),
        )
        return F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))

    sums = F.struct(total(counts).alias("a"), total(reference).alias("b"))
    return let(sums, lambda s: F.when((s["a"] > 0) & (s["b"] > 0), divergence(s)))


def _sums(column: Column, n: int) -> Column:
    return F.array(*[F.sum(F.get(column, F.lit(i))).cast("double") for i in range(n)])


def judge_quality(
    measured: DataFrame, limits: QualityLimits = QualityLimits(), lang: str = "lang", name: str = "measured",
    verdict: str = "quality",
) -> DataFrame:
    """Rows of ``measure_texts`` with a struct column of distances and verdicts.

    ``base_failed`` marks texts with too few words or too much repetition;
    ``kept`` is false for them and for texts too far from their language's
    reference.  The references cover all rows.  Rows of a null or unlisted
    language are compared with the characters of their own group and not by
    common words.  An empty table stays empty.  ``measured`` should be a
    stored table, since it is read twice.
    """
    m, verdict = F.col(name), free_name(measured, verdict)
    key, ref = free_name(measured, "reference_lang"), free_name(measured, "reference")
    others = m["n_words"] - F.aggregate(m["common"], F.lit(0).cast("long"), lambda s, x: s + x)
    common = F.concat(m["common"], F.array(others))
    code = F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("other")
    references = measured.groupBy(code.alias(key)).agg(
        F.struct(_sums(m["chars"], 6).alias("chars"), _sums(common, N_COMMON + 1).alias("common")).alias(ref)
    )
    joined = measured.withColumn(key, code).join(F.broadcast(references), key, "left")
    r = F.col(ref)
    char_distance = F.when(m["n_words"] >= limits.min_words_chars, js_distance(m["chars"], r["chars"]))
    common_distance = F.when(
        (m["n_words"] >= limits.min_words_common) & (F.col(key) != "other"), js_distance(common, r["common"])
    )
    base_failed = (m["n_words"] < limits.min_words) | (
        F.lit(100) * m["n_repeat_words"] > limits.max_repeat_percent * m["n_words"]
    )
    return joined.withColumn(
        verdict,
        let(
            F.struct(base_failed.alias("b"), char_distance.alias("c"), common_distance.alias("w")),
            lambda x: F.struct(
                x["b"].alias("base_failed"),
                x["c"].alias("char_distance"),
                x["w"].alias("common_distance"),
                (
                    ~x["b"]
                    & (F.coalesce(x["c"], F.lit(0.0)) <= limits.max_char_distance)
                    & (F.coalesce(x["w"], F.lit(0.0)) <= limits.max_common_distance)
                ).alias("kept"),
            ),
        ),
    ).drop(key, ref)


def good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    name, verdict = free_name(docs, "measured"), free_name(docs, "quality")
    measured = stored(measure_texts(docs, name=name), "quality")
    judged = judge_quality(measured, limits, name=name, verdict=verdict)
    return judged.filter(F.col(verdict)["kept"]).select(*docs.columns)
