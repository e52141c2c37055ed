"""Themes of cancellation text: requests grouped by the words they share, with each theme's leading terms."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.text import split_words
from churnkit.operators.text import term_frequencies

THEMES = 8
#: Terms that tell themes apart; the centre of each theme has a number for each of them.
VOCABULARY = 2000


def request_themes(
    cleaned: DataFrame, themes: int = THEMES, vocabulary: int = VOCABULARY, leading: int = 8, seed: int = 11
) -> DataFrame:
    """``request_id``, its ``theme`` (1 is the largest) and the theme's ``leading_terms``.

    ``cleaned`` has ``request_id`` and ``weighted_text``; repeated requests
    count once. Terms weigh more the fewer requests use them, and texts count
    alike whatever their length. The clustering is k-means over sparse vectors,
    with the rows in a fixed order, so a rerun finds the same themes. Requests
    without a term of the vocabulary have no theme.
    """
    texts = cleaned.select("request_id", "weighted_text").dropDuplicates(["request_id"])
    known = [r.term for r in term_frequencies(texts, vocabulary).collect()]
    nothing = texts.select("request_id", F.lit(None).cast("int").alias("theme"), F.lit(None).cast("array<string>").alias("leading_terms"))
    if not known:
        return nothing
    spark = cleaned.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = texts.withColumn("terms", F.array_intersect(split_words("weighted_text"), F.lit(known)))
    ordered = words.where(F.size("terms") > 0).repartition(tasks, "request_id").sortWithinPartitions("request_id").select("request_id", "terms")
    terms = CountVectorizerModel.from_vocabulary(known, "terms", "counts")
    weighing = Pipeline(stages=[terms, IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="features")]).fit(ordered)
    vectors = weighing.transform(ordered).select("request_id", "features").checkpoint()
    model = KMeans(k=themes, seed=seed, maxIter=30).fit(vectors)
    found = model.transform(vectors).select("request_id", F.col("prediction").alias("cluster"))

    top = [[known[i] for i in np.argsort(-centre, kind="stable")[:leading] if centre[i] > 0] for centre in model.clusterCenters()]
    sizes = {r.cluster: r["count"] for r in found.groupBy("cluster").count().collect()}
    largest_first = sorted(sizes, key=lambda c: (-sizes[c], top[c]))
    names = spark.createDataFrame([(c, n, top[c]) for n, c in enumerate(largest_first, 1)], "cluster int, theme int, leading_terms array<string>")
    placed = found.join(F.broadcast(names), "cluster").select("request_id", "theme", "leading_terms")
    return placed.unionByName(nothing.join(placed.select("request_id"), "request_id", "left_anti"))
