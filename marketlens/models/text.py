"""Bulletin risk classifier: word and bigram TF-IDF with sublinear term frequency, L2-normalised,
and a class-balanced logistic regression.

A bulletin's terms are counted within its row. Corpus and document frequencies are sums per term,
so that only terms are shuffled and never the (bulletin, term) pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize

# Tokens: runs of two or more word characters (Unicode aware), lower-cased.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"
MAX_TERMS = 15_000
C = 1.0
MAX_ITER = 1200


def tokens(text_col: str = "text"):
    """Unigrams followed by space-joined bigrams of the lower-cased text."""
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0)

    def with_bigrams(w):
        pairs = F.greatest(F.size(w) - 1, F.lit(0))
        return F.concat(w, F.zip_with(F.slice(w, F.lit(1), pairs), F.slice(w, F.lit(2), pairs),
                                      lambda first, second: F.concat_ws(" ", first, second)))

    # The one-element array binds the words, so that a text is split once and not once per bigram.
    return F.flatten(F.transform(F.array(words), with_bigrams))


def counted_terms(text_col: str = "text"):
    """The different terms of a text with their counts, from runs of equal terms in sorted order."""
    def runs(terms):
        starts = F.filter(F.sequence(F.lit(0), F.size(terms) - 1),
                          lambda i: (i == 0) | (F.get(terms, i) != F.get(terms, i - 1)))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda start, nth: F.struct(
            F.get(terms, start).alias("term"),
            (F.coalesce(F.get(s, nth + 1), F.size(terms)) - start).cast("long").alias("tf"))))

    # One-element arrays bind the sorted terms and the starts of their runs.
    some = F.filter(F.array(F.sort_array(tokens(text_col))), lambda terms: F.size(terms) > 0)
    return F.flatten(F.flatten(F.transform(some, runs)))


def term_counts(docs: DataFrame, id_col: str = "bulletin_id") -> DataFrame:
    """One row per bulletin and term; a bulletin is counted where it lies."""
    return docs.select(id_col, F.inline(counted_terms()))


def vocabulary(counts: DataFrame, n_docs: int, max_terms: int = MAX_TERMS) -> DataFrame:
    """Top ``max_terms`` terms by corpus frequency (ties by term) with a smoothed idf:
    ln((1 + n) / (1 + df)) + 1. The vocabulary is bounded by ``max_terms`` rows."""
    stats = counts.groupBy("term").agg(F.sum("tf").alias("freq"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.desc("freq"), F.asc("term")).limit(max_terms)
    ranked = top.withColumn("index", (F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("term"))) - 1)
                            .cast("int"))
    return ranked.select("term", "index", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def tfidf_vectors(docs: DataFrame, vocab: DataFrame, size: int, id_col: str = "bulletin_id", keep=()) -> DataFrame:
    """Per document: sparse L2-normalised (1 + ln tf) * idf over the vocabulary, beside the columns in ``keep``.

    The vocabulary goes to every task, so that no document's terms are moved."""
    known = vocab.orderBy("index").collect()
    idf = np.array([r["idf"] for r in known])

    @F.udf(returnType=VectorUDT())
    def weigh(counts):
        weights = (1 + np.log(counts.values)) * idf[counts.indices] if len(counts.indices) else counts.values
        return SparseVector(size, counts.indices, weights / (np.sqrt(weights @ weights) or 1.0))

    # No token is empty: the blank term stands for an empty vocabulary.
    counter = CountVectorizerModel.from_vocabulary([r["term"] for r in known] or [""], inputCol="_terms", outputCol="_counts")
    counted = counter.transform(docs.select(id_col, *keep, F.coalesce(tokens(), F.array().cast("array<string>")).alias("_terms")))
    return counted.select(id_col, *keep, weigh("_counts").alias("features"))


class TextRiskModel:
    def __init__(self, vocab: DataFrame, size: int, model):
        self.vocab, self.size, self.model = vocab, size, model

    def score(self, docs: DataFrame, id_col: str = "bulletin_id", keep=()) -> DataFrame:
        """The risk of every document, beside its id and the columns in ``keep``."""
        scored = self.model.transform(tfidf_vectors(docs, self.vocab, self.size, id_col, keep))
        return scored.select(id_col, *keep, vector_to_array("probability")[1].alias("risk_probability"))

    def coefficients(self) -> DataFrame:
        coef = self.model.coefficients.toArray().tolist()
        spark = self.vocab.sparkSession
        c = spark.createDataFrame(list(enumerate(coef)), "index int, coefficient double")
        return self.vocab.join(c, "index").select("term", "coefficient")


def fit_text_model(docs: DataFrame, label: str = "risk_label", id_col: str = "bulletin_id") -> TextRiskModel:
    from marketlens.models.suite import balanced_weights

    train = docs.where(F.col(label).isNotNull())
    n_docs = train.count()
    vocab = materialize(vocabulary(term_counts(train, id_col), n_docs))
    size = max(vocab.count(), 1)
    # The fit reads the vectors several times: for the class sizes, the solver and its summary.
    vecs = materialize(tfidf_vectors(train, vocab, size, id_col, (label,)))
    weighted, n = balanced_weights(vecs, label)
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="class_weight",
                            regParam=1.0 / (C * n), maxIter=MAX_ITER, tol=1e-4, standardization=False)
    model = lr.fit(weighted)
    return TextRiskModel(vocab, size, model)


def explanatory_terms(model: TextRiskModel, count: int = 15) -> DataFrame:
    """The ``count`` terms with the largest and the smallest coefficients."""
    coef = model.coefficients()
    high = coef.orderBy(F.desc("coefficient"), F.asc("term")).limit(count).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("coefficient"), F.asc("term")))).withColumn(
        "direction", F.lit("higher_risk"))
    low = coef.orderBy(F.asc("coefficient"), F.asc("term")).limit(count).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.asc("coefficient"), F.asc("term")))).withColumn(
        "direction", F.lit("lower_risk"))
    return high.unionByName(low).select("direction", F.col("rank").cast("int"), "term", "coefficient")
