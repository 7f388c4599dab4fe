"""Prepares a corpus for language-model training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), where ``docs`` has the
columns of ``documents`` and holds what the step before kept, and all but the last return
the same columns. ``run`` applies them to the stored documents and writes the result of
each step below the shared work folder, so a lost executor never costs a finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm import cross_parsing, importance, jobs, packing, secret_scan, simhash
from thermoline.session import fresh_folder

#: Texts of at least so many characters must fit one language better than any other by at least this share of phrases,
#: unless they are labelled with one of the two that fit best.
SURE_CHARS, SURE_SCORE = 200, 0.03


def apart(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of ``docs``, and the others in ``rest``, so that they never clash with a step's own columns."""
    return docs.select(*columns, F.struct(*[c for c in docs.columns if c not in columns]).alias("rest"))


def together(kept: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """The documents of rows that ``apart`` made with the same columns."""
    return kept.select(*[F.col(c) if c in columns else F.col("rest").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters, and long ones that neither a single language nor their label fits; fills in missing languages.

    If no document has a language, none can be told, and only texts without letters go.
    """
    model = cross_parsing.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = cross_parsing.identify(model, "text", docs, with_second=True).alias("found")
    marked = apart(docs, "text", "lang").select("*", found)
    labelled = F.col("lang").eqNullSafe(F.col("found.lang_pred")) | F.col("lang").eqNullSafe(F.col("found.second"))
    unsure = (F.length("text") >= SURE_CHARS) & (F.col("found.score") < SURE_SCORE) & ~(F.col("lang").isNotNull() & labelled)
    kept = marked.filter((F.col("found.lang_pred") != cross_parsing.UNDETERMINED) & ~unsure)
    return together(kept.withColumn("lang", F.coalesce("lang", "found.lang_pred")), docs, "text", "lang")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that importance resampling draws towards those labelled good."""
    selection = importance.learn_selection(docs, jobs.good_labels(spark, data_dir))
    return together(selection.weigh(apart(docs, "doc_id", "text")).filter("selected"), docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest id."""
    return together(simhash.one_of_each_group(apart(docs, "doc_id", "text")), docs, "doc_id", "text")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark; every document stays."""
    cleaned = secret_scan.redact(docs, secret_scan.scan(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the stored documents."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
