"""The training-data operators applied to a folder of tables: each job is a function (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.llm import (
    content_sort, decontamination, mixing, near_duplicates, outliers, secrets, sharding, surrogates, token_packing, toxicity, whitening,
)
from pushtrail.llm.common import row_name
from pushtrail.session import fresh_dir
from pushtrail.sources.tables import read_table


#: Documents below so many words, or with more than this share of repeated words, fail before any comparison.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


def judged_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The quality rules: fixed limits on length and repetition, then distance from what is usual."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = outliers.judge_documents(docs, carry).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("outlier"))


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of all documents and whether each is kept, rejected by a limit or an outlier of its kind."""
    judged = judged_documents(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a curriculum over all documents takes of each, at which points of the run and in which order."""
    doc = F.struct("doc_id", row_name().alias("at"))
    order = mixing.training_order(mixing.plan_curriculum(read_table(spark, tables_dir, "documents"), carry=doc))
    return order.select("doc.doc_id", "size", "source_size", "target", "taken", "positions", "places")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal size over all documents, equal texts together."""
    packed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), carry=["doc_id"], shards=8)
    return packed.select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, write the ids bit-packed, and list each document as read back from the files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = fresh_dir(spark, "token-ids")
    token_packing.write_packed(read_table(spark, tables_dir, "documents"), path, tokenizer_json, end_id=0)
    return token_packing.read_packed(spark, path, with_ids=False)


def secret_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, and which of them look live rather than copied from an example.

    The source of a document stands for the owner, its source and language for the repository.
    """
    found = secrets.find_secrets(
        read_table(spark, tables_dir, "documents"), owner="source", repository="concat_ws('/', source, lang)"
    )

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    live = F.transform(
        F.filter("spans", lambda s: s["live"]),
        lambda s: F.struct(s["start"].alias("start"), F.lit(9).alias("kind_no"), F.lit(secrets.LIVE).alias("kind"), s["end"].alias("end")),
    )
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.array_union(base, live))).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; the fifth whose id's checksum is divisible by 5 is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents with nearly the same text, over all documents."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions in any document, with their values kept or replaced throughout."""
    found = decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.where("consistent").select("doc_id", "item_id", "share", "changed")


def surrogate_texts(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates in place of personal data.

    Whoever knows the key can undo the replacement, so data to be published needs a secret one.
    """
    replaced = surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key)
    return replaced.select("doc.doc_id", "doc.text", "entities")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have exactly the same text, and the one of each such group that stays: the latest."""
    found = content_sort.exact_duplicates(read_table(spark, tables_dir, "documents"), carry=["doc_id"], keep_largest=True)
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight main components of all embeddings, each with variance 1 and uncorrelated with the others."""
    found = whitening.whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
