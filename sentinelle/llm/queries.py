"""Ready-made jobs over a folder of tables: each takes the session and the folder and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``.  Tokenizer
files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common_lines, contamination, conversations, nearest, packing, passages, pii, quality, simhash, token_counts, token_files, toxicity
from .storage import new_folder, prepare


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the part of the labels that training never reads."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four fifths of the labels."""
    docs, out = table(spark, root, "documents"), held_out(5, 0)
    model = toxicity.fit(docs, table(spark, root, "labels").where(~out))
    scored = toxicity.score(docs, model, "score", keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model trained on three quarters of the labels."""
    docs, out = table(spark, root, "documents"), held_out(4, 2)
    model = quality.fit(docs, table(spark, root, "labels").where(~out))
    scored = quality.score(docs, model, "score", keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands in the benchmark, in runs of 10 words."""
    found = contamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"), n=10, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the regular forms, and all spans."""
    docs = table(spark, root, "documents")
    found = pii.find_personal_data(docs, pii.fit(docs), keep=["doc_id"])

    def text_of(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("regular", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count_of, pii.KINDS), F.sha2(text_of("regular"), 256).alias("base_sha256"), text_of("personal").alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors to every 50th one, by cosine."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(table(spark, root, "documents"), least=50)


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded."""
    return token_counts.count_section_tokens(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def token_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as flat token files, and read each one's place and checksum back from them."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens."""
    return packed(table(spark, root, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(docs, tokenizer("word_bpe_49k.json"), size=2048, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packing.Limits(tokens=2048))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document stand in 10 documents or more, and a digest of the text that is left without them."""
    found = common_lines.drop_common_lines(table(spark, root, "documents").select("doc_id", "text"), least_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def conversation_repairs(rows: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the cheapest edits that repair it, and a digest of the result."""
    found = conversations.repair_conversations(rows)
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = found.rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines")).select(
        F.col("conv_id").alias("repaired"), F.sha2(F.array_join("lines.line", "\n"), 256).alias("digest"))
    both = found.report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    return both.select(*found.report.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
