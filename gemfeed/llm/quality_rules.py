"""Quality rules whose cutoffs keep the false rejection of good documents in check.

Each document gets simple measures of its whole text: words, symbols,
repeated lines and repeated phrases.  Fixed base rules reject very short and
mostly repeated texts.  Further rules compare a share (symbols per character,
repeated words, repeated lines, upper-case letters) with a cutoff that is
learned from labelled documents:

* Documents fall into strata by length.  In every stratum, each rule tries a
  grid of cutoffs on the labelled good documents.
* A cutoff is safe when the exact binomial test rejects "more than the
  allowed share of good documents would be rejected".  The allowed share is
  split over the rules and the error probability over all tests (Bonferroni),
  so with probability ``1 - ERROR`` all chosen rules together reject at most
  ``MAX_FALSE_REJECTION`` of the good documents of each stratum.
* The strictest safe cutoff applies.  A stratum with too few labels gets no
  cutoff, and then only the base rules reject there.

All steps are Spark column functions; measures are written once to the shared
work folder, because the cutoffs and the verdicts both read them.

Null and empty texts have no words and fail the base rules.  Repeated rows get
equal results.  A table without labels leaves only the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.session import new_work_dir

WHITE = r"\x20\x09-\x0D"
MAX_FALSE_REJECTION = 0.04
ERROR = 0.05
CUTOFFS = [round(0.01 * 1.35 ** k, 4) for k in range(16)]
STRATA = {"short": 200, "medium": 1000}  # upper ends in words; longer texts are "long"
SHARES = ["symbol_share", "repeat_share", "dup_line_share", "upper_share"]


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


PLACE_BITS = 24


def _keyed_windows(words: Column) -> Column:
    """For every 3-word window, the high bits of its hash over its place, as one sortable number."""
    key = lambda x, k: F.shiftleft(F.shiftright(F.xxhash64(x, F.get(words, k + 1), F.get(words, k + 2)),
                                                PLACE_BITS), PLACE_BITS) + k
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), key)


def _repeated_places(words: Column, windows: Column) -> Column:
    """Ascending places of windows that occur again, given the sorted keys of ``_keyed_windows``."""
    place = lambda key: key.bitwiseAND(F.lit(2 ** PLACE_BITS - 1)).cast("int")
    near = lambda a, b: F.coalesce(F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS), F.lit(False))
    repeats = F.filter(windows, lambda x, k: near(x, F.get(windows, k + 1)) | near(x, F.get(windows, k - 1)))
    phrase = lambda at: F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))
    # Hashes only bring windows together; what counts is that the words are equal.
    spelled = F.array_sort(F.transform(repeats, lambda x: F.struct(phrase(place(x)).alias("phrase"), place(x).alias("at"))))
    same = lambda a, b: F.coalesce(a["phrase"] == b["phrase"], F.lit(False))
    return F.when(F.size(repeats) == 0, F.array().cast("array<int>")).otherwise(bind(spelled, lambda s: F.array_sort(
        F.transform(F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))), lambda x: x["at"]))))


def _covered(places: Column) -> Column:
    """Words covered by the 3-word windows that start at the given ascending places."""
    steps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures of every whole text; one row per input row.

    ``n_repeat_words`` counts the words that lie in a 3-word window found
    twice or more in the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.col(id_column).alias("doc_id"), text.alias("body"),
                        F.regexp_extract_all(text, F.lit(f"([^{WHITE}]+)"), F.lit(1)).alias("words"))
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(f"[^{WHITE}]"))
    removed = lambda pattern: F.length("body") - F.length(F.regexp_replace("body", pattern, ""))
    windows = words.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed(r"[#*$%&|<>]+").cast("long").alias("n_symbols"), removed("[A-Z]+").cast("long").alias("n_upper"),
        lines.alias("lines"), F.sort_array(_keyed_windows(F.col("words"))).alias("windows"))
    places = windows.withColumn("places", _repeated_places(F.col("words"), F.col("windows")))
    return places.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("places")).cast("long").alias("n_repeat_words"), "n_upper",
        F.size("lines").cast("long").alias("n_lines"))


def with_shares(measures: DataFrame) -> DataFrame:
    """Adds the shares that the learned rules test, and the length stratum."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    stratum = F.lit("long")
    for name, end in sorted(STRATA.items(), key=lambda x: -x[1]):
        stratum = F.when(F.col("n_words") < end, name).otherwise(stratum)
    return measures.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "upper_share": share("n_upper", "word_chars"),
        "stratum": stratum})


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from running logarithms."""
    odds = F.lit(p / (1 - p))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("log_term"), F.lit(0.0).alias("total"))
    step = lambda state, i: F.struct(
        (state["log_term"] + F.when(i < n, F.log(odds * (n - i) / (i + 1))).otherwise(0.0)).alias("log_term"),
        (state["total"] + F.exp(state["log_term"])).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, step, lambda state: F.least(state["total"], F.lit(1.0)))


def safe_cutoffs(measures: DataFrame, good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                 error: float = ERROR) -> DataFrame:
    """Per stratum and rule, the strictest cutoff that is proven safe on the labelled good documents.

    ``good`` holds the ids of documents labelled good, in ``doc_id``.
    """
    tests = (len(STRATA) + 1) * len(SHARES) * len(CUTOFFS)
    allowed = max_false_rejection / len(SHARES)
    held = measures.join(good.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_semi")
    counts = held.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.count_if(F.col(share) > cutoff).alias(f"{share}_{i}") for share in SHARES for i, cutoff in enumerate(CUTOFFS)])
    grid = F.array(*[F.struct(F.lit(share).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{share}_{i}").alias("rejected"))
                     for share in SHARES for i, cutoff in enumerate(CUTOFFS)])
    rows = counts.select("stratum", "n", F.explode(grid).alias("test")).select("stratum", "n", "test.*")
    p_value = F.when(F.col("rejected") >= F.col("n") * allowed, 1.0).otherwise(
        binomial_tail(F.col("rejected"), F.col("n"), allowed))
    return (rows.where(p_value <= error / tests).groupBy("stratum", "rule").agg(
        F.min("cutoff").alias("cutoff"), F.first("n").alias("n_labelled")))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document; ``labels`` holds ``doc_id`` and ``quality`` (1 is good).

    ``failed_rules`` names the learned rules that a document fails.
    """
    path = f"{new_work_dir(docs.sparkSession, 'quality-measures')}/table"
    measure(docs, id_column, text_column).write.parquet(path)
    measures = with_shares(docs.sparkSession.read.parquet(path))
    cutoffs = safe_cutoffs(measures, labels.where("quality = 1"))
    # At most one row per stratum, so the broadcast has a fixed size.
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.filter(F.array(*[
        F.when(F.col(share) > F.try_element_at("cutoffs", F.lit(share)), share) for share in SHARES]), lambda x: x.isNotNull())
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measures.join(F.broadcast(wide), "stratum", "left")
            .withColumn("failed_rules", F.array_join(failed, ","))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & (F.col("failed_rules") == "")).alias("kept"),
                    "failed_rules", "stratum"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document, with cutoffs learned from the quality labels."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
