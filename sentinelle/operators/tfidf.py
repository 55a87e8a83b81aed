"""Tokens, smoothed TF-IDF vocabulary and unit-length TF-IDF vectors.

idf = ln((1 + N) / (1 + doc_freq)) + 1, with N counting every document,
including those without tokens.  Vectors are term count x idf, scaled to unit
L2 norm per document; unseen terms are dropped before scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokenize
from .indexing import sequential_index


def tokenize_column(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, tokens) with tokens in order of appearance, repeats kept."""
    return df.select(id_col, tokenize(F.col(text_col)).alias("tokens"))


# Vocabularies up to this many terms are broadcast to the documents they weigh;
# larger ones are joined by term with a shuffle.
BROADCAST_TERMS = 2_000_000


def fit_vocabulary(tokens: DataFrame, id_col: str) -> DataFrame:
    """(term, idx, doc_freq, idf) over all documents; idx follows code-point order."""
    doc_freq = (
        tokens.select(id_col, F.explode(F.array_distinct("tokens")).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    return _score_terms(doc_freq, tokens)


def _score_terms(doc_freq: DataFrame, documents: DataFrame) -> DataFrame:
    n_docs = documents.agg(F.count(F.lit(1)).alias("n_docs"))
    # n_docs is one row.
    scored = doc_freq.crossJoin(F.broadcast(n_docs)).select(
        "term", "doc_freq",
        (F.log((1.0 + F.col("n_docs")) / (1.0 + F.col("doc_freq"))) + 1.0).alias("idf"),
    )
    return sequential_index(scored, "term", "idx").select("term", "idx", "doc_freq", "idf")


def term_counts(tokens: DataFrame, id_col: str) -> DataFrame:
    """(id, term, c): occurrences of each term per document.

    The table is hash-partitioned on the document id before counting, so the
    norm window below needs no second shuffle.  Documents are shuffled whole: a
    row for each token would take several times the memory.
    """
    exploded = tokens.select(id_col, "tokens").repartition(id_col).select(id_col, F.explode("tokens").alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("c"))


def tfidf_vectors(tokens: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, idx, value) for terms of the vocabulary, unit L2 norm per document."""
    return weigh_counts(term_counts(tokens, id_col), vocabulary, id_col)


def fit_transform(tokens: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Vocabulary and vectors from one tokenising pass.

    Term counts are computed once, partitioned by document, and checkpointed;
    document frequencies are the number of count rows per term, and the vectors
    weigh the same counts.
    """
    counts = term_counts(tokens, id_col).checkpoint()
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    vocabulary = _score_terms(doc_freq, tokens.select(id_col))
    return vocabulary, weigh_counts(counts, vocabulary, id_col)


def weigh_counts(counts: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """Unit-length count x idf weights from per-document term counts.

    A vocabulary of at most BROADCAST_TERMS terms (counted, so the bound is
    checked) is broadcast: the counts keep their partitioning by document and
    the norm needs no further shuffle.
    """
    terms = vocabulary.select("term", "idx", "idf")
    if terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    weighted = counts.join(terms, "term", "inner")
    r = F.col("c") * F.col("idf")
    norm = F.sqrt(F.sum(r * r).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", "idx", (r / norm).alias("value"))
