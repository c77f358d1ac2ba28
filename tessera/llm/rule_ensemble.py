"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root to a node
becomes a rule, a conjunction of limits on statistics. A logistic regression
with a lasso penalty then keeps the few rules that matter. The result is a
Spark column expression over the statistics, which runs in any query.

Empty and null texts have statistics of zero and get a score like any others.
Without both labels to learn from, every text scores the share of good ones,
or 0.5 if nothing is labelled. Documents whose id has several labels count once
for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, store
from tessera.llm.language_id import fold
from tessera.llm.quality_rules import repeated_words

# About this many labelled documents are learned from.
TRAINING_DOCUMENTS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.002
# Documents that score less are predicted to be poor.
THRESHOLD = 0.3

_SYMBOLS = b"#*$%&|<>{}[]~^_=+\\"
_PUNCTUATION = b".,;:!?"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
STATISTICS = ("words", "word_length", "symbols", "punctuation", "exclamations", "bars", "capitals",
              "digits", "distinct_words", "repeated_words", "repeated_lines", "words_per_line")


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS``: counts per word, per character or per line."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)

    def share(characters: bytes) -> float:
        return (size - len(text.translate(None, characters))) / size

    lines = [line for line in text.split(b"\n") if line.strip()]
    return (float(n), sum(map(len, words)) / n, share(_SYMBOLS), share(_PUNCTUATION),
            text.count(b"!") / n, text.count(b"|") / n, share(_CAPITALS), share(_DIGITS),
            len(set(words)) / n, repeated_words(words) / n, 1 - len(set(lines)) / len(lines),
            n / len(lines))


def with_statistics(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the statistics of each text."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(body or b"") for body in batch["_body"].to_pylist()]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [*[batch[key] for key in keys], *[pa.array(c, pa.float64()) for c in columns]],
                names=[*keys, *STATISTICS])

    kept = [f"`{key}` {docs.schema[key].dataType.simpleString()}" for key in keys]
    return docs.select(*keys, F.col(text).cast("binary").alias("_body")).mapInArrow(
        measure, ", ".join([*kept, *[f"{name} DOUBLE" for name in STATISTICS]]))


@dataclass(frozen=True)
class Limit:
    """One side of a split: a statistic at most, or over, a value."""

    statistic: str
    value: float
    at_most: bool

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value <= self.value if self.at_most else value > self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'<=' if self.at_most else '>'} {self.value:.4g}"


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule holds when all its limits do."""

    intercept: float
    rules: tuple[tuple[float, frozenset[Limit]], ...] = ()

    def score(self) -> Column:
        """The probability of a good text, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, limits in self.rules:
            total = total + F.when(_holds(limits), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join(f"{weight:+.3f} if {' and '.join(sorted(map(str, limits)))}"
                         for weight, limits in sorted(self.rules, key=lambda r: -abs(r[0])))


def _holds(limits: frozenset[Limit]) -> Column:
    first, *rest = [limit.column() for limit in sorted(limits, key=str)]
    for column in rest:
        first = first & column
    return first


def _paths(node, path: frozenset[Limit] = frozenset()) -> Iterator[frozenset[Limit]]:
    """The limits on the way to every node of a fitted tree."""
    if path:
        yield path
    if node.numDescendants():
        split = node.split()
        name = STATISTICS[split.featureIndex()]
        yield from _paths(node.leftChild(), path | {Limit(name, split.threshold(), True)})
        yield from _paths(node.rightChild(), path | {Limit(name, split.threshold(), False)})


def learn_rules(sample: DataFrame, label: str = "label") -> RuleModel:
    """Rules from a bounded table of ``STATISTICS`` and a 0 or 1 ``label``."""
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    n, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    if good in (0, n):
        return RuleModel(0.0 if not n else 20.0 if good else -20.0)
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=DEPTH, seed=1,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())},
                   key=lambda limits: sorted(map(str, limits)))
    held = sample.select(F.col(label).cast("double").alias("label"),
                         *[_holds(rule).cast("double").alias(f"r{i}")
                           for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))],
                              outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(vectors)
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple(
        (weight, rule) for weight, rule in zip(weights, rules, strict=True) if weight))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Statistics and label of about ``size`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. The choice is by
    a hash of the id, so it does not depend on the order of the rows.
    """
    known = labels.dropna(subset=["doc_id", "label"])
    share = min(1.0, size / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # The sample is bounded, so the texts need no shuffle to meet it.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known.filter(place < share)), "doc_id")
    return store(with_statistics(chosen, ["label"]), "rule-sample")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is never learned from."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", F.col("quality").cast("int").alias("label"))
    model = learn_rules(labelled_sample(docs, labels.filter(fold(F.col("doc_id"), 5) != 0)))
    score = F.col("score")
    return (with_statistics(docs, ["doc_id"]).withColumn("score", model.score())
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    F.when(score >= THRESHOLD, 1).otherwise(0).alias("predicted")))
