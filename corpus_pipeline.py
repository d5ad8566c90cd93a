"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
it kept, and the folder with the tables ``labels`` and ``benchmark``.  Its
result is written to the shared work folder and read again as the input of the
next one.  All stages but the last return the columns of the documents.

Null and empty texts, repeated rows and further columns are handled as each
operator's module says.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm import benchmark_leaks, near_duplicates, packing, quality_neighbours, repeated_passages
from gemfeed.session import new_work_dir


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique key per row, stored so that every later reading finds the same keys, and its column.

    Ids can't tell rows apart where they are missing or repeated.
    """
    path, key = f"{new_work_dir(spark, 'keyed')}/documents", "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_neighbours.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_neighbours.keep_good(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    docs, key = _keyed(spark, docs)
    kept = near_duplicates.near_duplicates(docs, key_column=key).where("kept")
    return docs.join(kept.select(F.col("row").alias(key)), key, "left_semi").drop(key)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document without any word left goes."""
    cut = repeated_passages.drop_repeated_passages(docs, keep_untouched=True)
    values = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    kept = cut.where("n_removed = 0 or n_removed < n_words")
    return kept.select(*[values.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    docs, key = _keyed(spark, docs)
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column=key)
    return docs.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents below ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
