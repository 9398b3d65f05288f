"""Document quality with empirical Bayes: what a text shows, weighed with the record of its site.

A classifier gives each text its own evidence.  Sites and their sections get the share of good
documents found there, drawn towards the level above the more, the fewer documents they have: a section towards
its site, a site towards the whole corpus.  How strongly is estimated from how much sites really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.rules import MEASURES, measure
from leadtime.llm.tasks import settled, slices

#: About this many labelled texts train the classifier.
SAMPLE = 20_000
#: Odds are kept between these, so no site or text is ever certain.
LEAST = 1e-4


@dataclass
class Classifier:
    """A logistic regression over text measurements."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.middle) / self.scale, -8, 8)
        return self.weights[0] + scaled @ self.weights[1:]


def features(texts: list[str]) -> np.ndarray:
    """Shares and lengths that tell prose from menus, shouting, symbol noise and repetition."""
    found = dict(zip(MEASURES, measure(texts).T.astype(float), strict=True))
    words, lines = np.maximum(found["n_words"], 1), np.maximum(found["n_lines"], 1)
    return np.stack([
        np.log1p(found["n_words"]), found["word_chars"] / words, np.sqrt(found["n_symbols"] / words),
        np.sqrt(found["n_dup_lines"] / lines), np.sqrt(found["n_repeat_words"] / words),
        found["n_upper"] / np.maximum(found["n_letters"], 1), found["n_distinct_words"] / words,
        np.sqrt(found["n_marks"] / words)], axis=1)


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> Classifier:
    """Newton's method on the penalised likelihood.  With one class only, or no rows, every text gets the same odds."""
    middle = rows.mean(axis=0) if len(rows) else np.zeros(8)
    scale = np.maximum(rows.std(axis=0), 1e-3) if len(rows) else np.ones(8)
    share = (good.sum() + 1) / (len(good) + 2)
    weights = np.zeros(rows.shape[1] + 1 if len(rows) else 9)
    weights[0] = np.log(share / (1 - share))
    if len(set(good.tolist())) == 2:
        x = np.column_stack([np.ones(len(rows)), np.clip((rows - middle) / scale, -8, 8)])
        penalty = np.full(len(weights), ridge)
        penalty[0] = 1e-6
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (good - p) - penalty * weights)
            weights += np.clip(step, -4, 4)
            if np.abs(step).max() < 1e-6:
                break
    return Classifier(middle, scale, weights)


def train(labelled: DataFrame, label_col: str, text_col: str, sample: int = SAMPLE) -> Classifier:
    """Fit the classifier on about ``sample`` of the labelled texts, measured on the executors."""
    known = labelled.where(F.col(label_col).isNotNull())
    count = known.count()
    draw = F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1 << 20)) / float(1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = features([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["good", "x"])

    rows = (known.where(draw < sample / max(count, 1)).select(F.col(label_col).cast("double").alias("good"), text_col)
            .mapInArrow(run, "good double, x array<double>").collect())
    return fit(np.array([r["x"] for r in rows]), np.array([r["good"] for r in rows]))


def logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(LEAST)), F.lit(1 - LEAST))
    return F.log(p / (1 - p))


def strength(groups: DataFrame, good: str, docs: str, centre: Column) -> float:
    """How many documents the level above counts for: the beta prior whose spread matches that of the groups' shares."""
    share = F.col(good) / F.col(docs)
    row = groups.agg(
        F.sum(F.col(docs) * (share - centre) ** 2).alias("between"), F.sum(F.col(docs) * centre * (1 - centre)).alias("within"),
        F.sum(docs).alias("docs"), F.count("*").alias("groups")).first()
    if not row["docs"] or not row["within"]:
        return 1.0
    # Shares of n draws spread by c (1 - c) / n; what goes beyond that is real difference between groups.
    spread = (row["between"] / row["within"] - row["groups"] / row["docs"]) / max(1 - row["groups"] / row["docs"], 1e-9)
    return min(max(1 / max(spread, 1e-9) - 1, 1.0), 1e6)


def site_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality") -> DataFrame:
    """How likely each document is good, from its text, its section and its site.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad) for some documents.  Sections and sites count a labelled document by its
    label and any other by its text, and leave out the document that is judged.  Returns ``id_col``, ``text_score``, ``site_score``,
    ``section_score``, ``score`` and ``kept`` (a score of a half or more) for every row.

    Null texts are empty; null sites and sections are groups of their own; of repeated labels the worst counts; rows that
    repeat an id are judged each for itself.
    """
    worst = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(site, F.lit("")).alias("site"),
                       F.coalesce(section, F.lit("")).alias("section"))
    worst = worst.withColumnRenamed(id_col, "id")
    model = docs.sparkSession.sparkContext.broadcast(train(rows.select("id", "text").join(worst, "id"), "label", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = model.value.logit(features([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array(odds)],
                                                 names=["id", "site", "section", "odds"])

    kind = docs.schema[id_col].dataType.simpleString()
    judged = rows.mapInArrow(run, f"id {kind}, site string, section string, odds double")
    judged = settled(judged.join(worst, "id", "left").withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))
                     .withColumn("good", F.coalesce(F.col("label").cast("double"), "text_score")))
    sections = settled(judged.groupBy("site", "section").agg(F.sum("good").alias("good"), F.count("*").alias("docs")))
    sites = settled(sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("docs").alias("site_docs")))
    total = sites.agg(F.sum("site_good"), F.sum("site_docs")).first()
    centre = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    above = strength(sites, "site_good", "site_docs", F.lit(centre))
    both = sections.join(sites, "site")
    within = strength(both, "good", "docs", (F.col("site_good") + above * centre) / (F.col("site_docs") + above))
    joined = judged.join(both.withColumnsRenamed({"good": "section_good", "docs": "section_docs"}), ["site", "section"])
    site_score = (F.col("site_good") - F.col("good") + above * centre) / (F.col("site_docs") - 1 + above)
    section_score = (F.col("section_good") - F.col("good") + within * F.col("site_score")) / (F.col("section_docs") - 1 + within)
    return (
        joined.withColumn("site_score", site_score).withColumn("section_score", section_score)
        .withColumn("score", 1 / (1 + F.exp(-(F.col("odds") + logit(F.col("section_score")) - logit(F.lit(centre))))))
        .select(F.col("id").alias(id_col), "text_score", "site_score", "section_score", "score", (F.col("score") >= 0.5).alias("kept"))
    )
