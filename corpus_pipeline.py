"""Turn raw documents into a training mix, one written stage after another.

Each stage works on everything its predecessor kept. Stages take the session, the
documents so far and the folder of tables, and return documents. ``documents`` may have
any other columns, also ones named like those that a stage works with; they stay as they
are. Documents without a text are too short and go with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.llm.common import table
from promolab.llm.decontaminate import find_passages
from promolab.llm.mixing import mix_sources, size_documents
from promolab.llm.near_duplicates import group_near_duplicates
from promolab.llm.pii import pseudonymize, session_key
from promolab.llm.quality import fit_forest, judge_quality
from promolab.session import materialize, new_work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    forest = fit_forest(docs, table(spark, data_dir, "labels"))
    rules = free_name(docs, "_rules")
    return judge_quality(docs, forest, into=rules).where(F.col(rules)["kept"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    passages = free_name(docs, "_passages")
    found = find_passages(docs, table(spark, data_dir, "benchmark"), into=passages)
    return found.where(F.size(passages) == 0).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms into the texts; ``n_chars`` follows the new text."""
    into = free_name(docs, "_new")
    new, text = pseudonymize(docs, session_key(spark), into=into), F.col(into)["text"]
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(text == F.col("text"), F.col("n_chars")).otherwise(F.char_length(text).cast("long"))
    return new.withColumns(changed).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    ``copy`` numbers the copies of a document from 1; it is called ``copy_`` where the
    documents already have a column of that name.
    """
    n = free_name(docs, "_copies")
    copies = (mix_sources(materialize(size_documents(docs))).where("copies > 0")
              .groupBy("doc_id").agg(F.max("copies").alias(n)))
    return (docs.join(copies, "doc_id")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(n).cast("int"))).alias(free_name(docs, "copy"))))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
