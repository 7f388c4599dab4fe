"""Jobs on the corpus tables: each takes (spark, data_dir) and returns one operator's whole result.

``documents`` has doc_id, text, lang and source, ``labels`` doc_id, quality and toxic (0 or 1),
``embeddings`` vec_id and embedding, ``conversations`` conv_id, turn, role and text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm import bpe, cross_parsing, fill_in_middle, importance, merkle, personal_data, reply_trees, secret_scan
from thermoline.llm.block_join import nearest
from thermoline.llm.context_tree import context_tree_scores
from thermoline.llm.packing import pack
from thermoline.llm.simhash import near_duplicates
from thermoline.llm.top_k import exact_top


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; good are those of good quality that are not labelled toxic."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    return table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & ~toxic).alias("good"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document, and whether it is drawn for training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.learn_selection(docs, good_labels(spark, data_dir)).weigh(docs).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible secrets in the documents, with the probability that each is one."""
    return secret_scan.scan(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under context trees learned from four fifths of them."""
    return context_tree_scores(table(spark, data_dir, "documents"), fold("doc_id", 5) == 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = cross_parsing.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), cross_parsing.identify(model, "text", docs).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    return pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and digests what the output reads back as."""
    formatted = reply_trees.conversations(reply_trees.threads(turns))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"), reply_trees.turns("conversation").alias("turns"),
        reply_trees.learned_text("conversation", "learned").alias("loss"), F.length("conversation").alias("formatted_chars"),
    )
    line_feed = F.lit("\n")
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line_feed, t["text"], line_feed)), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    docs = table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_column(spark, "text").alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode_column(spark, "ids"))
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth vector."""
    return exact_top(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans, and a digest of those that patterns and checksums alone confirm."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.spans("text").alias("found"))
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    confirmed = F.filter("found", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(confirmed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_documents(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and whether each document still belongs to it as it was received.

    ``received_text`` is the text that arrived for a document, beside the columns of ``documents``.
    """
    received = merkle.row_digest(*DOCUMENT_FIELDS[:-1], "received_text").alias("received")
    rows = docs.select("doc_id", "source", merkle.row_digest(*DOCUMENT_FIELDS).alias("digest"), received)
    proved = merkle.prove(rows, F.col("digest"), keep=["received"]).withColumn("folded_root", merkle.folded("received", "proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_digests("proof"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the output and of the text read back from it."""
    cut = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )
