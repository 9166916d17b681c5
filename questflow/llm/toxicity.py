"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their first letters, so that inflected forms
share a term.  They are hashed into a fixed number of columns, and those that depend most on
the label are kept.  The factorization machine adds to the weight of each term one for every
pair of terms, the product of two short vectors: words that are harmless alone can count when
they meet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questflow.llm.language import held_out

#: Labelled documents that the model is fitted on, on average, if there are more.
TRAINING_DOCUMENTS = 10_000
HASHED_TERMS = 1 << 18
KEPT_TERMS = 1_000
#: Lengths of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)
#: Training documents that a kept term is in, at least.
LEAST_DOCUMENTS = 3
THRESHOLD = 0.3


def hashed_terms(text: str) -> Column:
    """Columns of the distinct lower-case words of a text and of their beginnings, as strings."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"))
    heads = [F.transform(words, lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in BEGINNINGS]
    return F.transform(F.array_distinct(F.concat(words, *heads)), lambda term: F.pmod(F.xxhash64(term), F.lit(HASHED_TERMS)).cast("string"))


def telling_terms(rows: DataFrame, total: int, positive: float, keep: int = KEPT_TERMS) -> list[str]:
    """The ``keep`` hashed terms with the largest chi-square between presence and ``label``."""
    seen = rows.select("label", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
    expected = F.col("n") * positive / total
    spread = expected * (1 - positive / total) * (1 - F.col("n") / (total + 1))
    ranked = seen.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(((F.col("hits") - expected) ** 2 / spread).desc(), "term")
    return [row["term"] for row in ranked.select("term").limit(keep).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """The kept hashed terms and the factorization machine over them."""

    features: CountVectorizerModel
    machine: FMClassificationModel

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``score``: the probability, 0 to 1, that the text is toxic.

        A null or empty text gets the score of a text without any telling term.
        """
        packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"))
        found = self.machine.transform(self.features.transform(packed.select("row", hashed_terms("text").alias("terms"))))
        return found.select("row.*", vector_to_array("probability")[1].alias("score"))


def fit(rows: DataFrame, text: str = "text", label: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """The model fitted on labelled ``rows``, or None unless both labels occur.

    Rows with another label than 0 and 1 are left out.  Of more than ``documents`` rows, a share drawn by a
    hash of the text is used.
    """
    rows = rows.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
    share = 1_000_000 * documents / max(rows.count(), 1)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).select("label", hashed_terms("text").alias("terms")).persist()
    try:
        total, positive = drawn.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        kept = telling_terms(drawn, total, positive) if 0 < positive < total else []
        if not kept:
            return None
        features = CountVectorizerModel.from_vocabulary(kept, inputCol="terms", outputCol="features").setBinary(True)
        machine = FMClassifier(factorSize=4, stepSize=0.05, maxIter=100, regParam=1e-3, seed=7).fit(features.transform(drawn).select("label", "features"))
        return ToxicityModel(features, machine)
    finally:
        drawn.unpersist()


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    Labels of three quarters of the documents are learned from; the rest are held out.  Where
    these labels don't hold both classes, every score is 0.
    """
    apart = held_out("doc_id", 4, 2)
    known = labels.where(~apart & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit(docs.select("doc_id", "text").join(known, "doc_id"))
    rows = docs.select("doc_id", apart.alias("held_out"), "text")
    scored = model.score(rows) if model else rows.withColumn("score", F.lit(0.0))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
