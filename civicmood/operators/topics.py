"""What people talk about: every post in one topic, found from the words that posts share.

The model is a mixture of unigrams fitted by classification EM: a naive Bayes model is
trained on the posts' present topics, moves each post to its likeliest topic, and is
trained again. The first topics are groups of words that occur together in posts.
All counts cover all posts and are whole numbers, so the result is the same on every run
and for every partitioning. The driver holds only the vocabulary, of bounded size, and the
number of posts for each pair of its words.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmood.functions.numeric import mean_score
from civicmood.functions.text import keyword_tokens
from civicmood.session import new_output_dir

VOCABULARY = 2000  # most frequent words that tell topics apart
COMMONEST = 0.5    # words in more than this share of the posts tell nothing
LEAST_POSTS = 3    # nor do words in fewer posts
ROUNDS = 10


def topic_vocabulary(words: DataFrame, size: int = VOCABULARY) -> list[str]:
    """The words in most posts, without the very common and the rare; ties alphabetical."""
    total = words.count()
    counts = words.select(F.explode("words").alias("word")).groupBy("word").count() \
        .where((F.col("count") >= LEAST_POSTS) & (F.col("count") <= max(LEAST_POSTS, COMMONEST * total)))
    return [r["word"] for r in counts.orderBy(F.col("count").desc(), "word").limit(size).collect()]


def word_groups(together: np.ndarray, posts: int, topics: int) -> np.ndarray:
    """Groups of words that occur together more than chance has it: the group of each word.

    ``together[i, j]`` is the number of posts with both words, ``together[i, i]`` those with
    the word. Words are compared by whom they keep company with (k-means on their positive
    pointwise mutual information), and weigh by how often and how closely they keep it, so
    that words at home everywhere decide nothing. Each first centre is the weightiest
    word unlike the centres before it.
    """
    alone = np.diag(together).astype(float)
    with np.errstate(divide="ignore"):
        company = np.maximum(0, np.log(together * posts / np.outer(alone, alone)))
    # Pairs seen once or twice are chance; rare words would follow them.
    company *= together / (together + 2.0)
    np.fill_diagonal(company, 0)
    length = np.linalg.norm(company, axis=1)
    company /= np.maximum(length, 1e-12)[:, None]
    weight = np.sqrt(alone) * length
    centres = [int(np.round(weight, 9).argmax())]
    likeness = company @ company[centres[0]]
    while len(centres) < min(topics, len(alone)):
        # Rounding keeps ties ties, whatever the order of the additions inside.
        centres.append(int(np.round((1 - likeness) * weight, 9).argmax()))
        likeness = np.maximum(likeness, company @ company[centres[-1]])
        likeness[centres] = 1
    middle = company[centres]
    for _ in range(20):
        group = np.round(company @ middle.T, 9).argmax(axis=1)
        middle = np.stack([(company * (weight * (group == k))[:, None]).sum(axis=0) for k in range(len(middle))])
        middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-12)
    return group


def assign_topics(posts: DataFrame, text_col: str = "full_text", topics: int = 20, vocabulary: int = VOCABULARY) -> DataFrame:
    """(post_id, words, topic) of every post, topics in no order; NULL for a post without a word of the vocabulary.

    There can be fewer than ``topics``, as one that loses all its posts is gone.
    """
    spark = posts.sparkSession
    words = _written(posts.select("post_id", F.array_distinct(keyword_tokens(F.col(text_col))).alias("words")), "topic-words")
    names = topic_vocabulary(words, vocabulary)
    if not names:
        return words.withColumn("topic", F.lit(None).cast("int"))
    counted = CountVectorizerModel.from_vocabulary(names, "words", "features").transform(words)
    counted = _written(counted.withColumn("known", F.size(F.unwrap_udt("features")["indices"]) > 0), "topic-counts")
    known = counted.where("known")
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(known.select("features"), "features"))
    together = matrix.computeGramianMatrix().toArray()
    group = word_groups(together, known.count(), topics)

    # The first model knows each group by its words; every further one by the posts that the last one gave it.
    first = [(float(k), Vectors.dense(np.diag(together) * (group == k))) for k in np.unique(group)]
    trainer = NaiveBayes(labelCol="topic", modelType="multinomial")
    model = trainer.fit(spark.createDataFrame(first, ["topic", "features"]))
    for _ in range(ROUNDS):
        model = trainer.fit(model.transform(known).select(F.col("prediction").alias("topic"), "features"))
    return model.transform(counted).select("post_id", "words", F.when(F.col("known"), F.col("prediction").cast("int")).alias("topic"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discover_topics(posts: DataFrame, text_col: str = "full_text", topics: int = 20, top_words: int = 8,
                    vocabulary: int = VOCABULARY) -> DataFrame:
    """Every post with its topic, and the topic's distinguishing words, size and mean compound.

    Topics are numbered from 1, the largest first. Posts without a word of the vocabulary,
    blank ones among them, form topic 0, which has no words. A word distinguishes a
    topic by how much more often its posts use it than all posts do.
    """
    found = _written(assign_topics(posts, text_col, topics, vocabulary).join(posts.select("post_id", "compound"), "post_id"), "topics")
    sizes = found.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"), mean_score(F.col("compound")).alias("avg_compound"))
    # From here on one row per topic, or per topic and word of the vocabulary.
    number = F.when(F.col("topic").isNull(), 0).otherwise(F.row_number().over(
        Window.orderBy(F.col("topic").isNull(), F.col("posts").desc(), "topic")))
    sizes = sizes.withColumn("number", number)
    uses = found.where("topic IS NOT NULL").select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.where("topic IS NOT NULL").agg(F.sum("posts")).first()[0] or 0
    everywhere = F.sum("n").over(Window.partitionBy("word"))
    surplus = F.col("n") * F.ln(F.col("n") * F.lit(float(total)) / (F.col("posts") * F.col("everywhere")))
    ranked = uses.withColumn("everywhere", everywhere).join(F.broadcast(sizes), "topic") \
        .withColumn("surplus", F.round(surplus, 9)).where("surplus > 0") \
        .withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("surplus").desc(), "word"))) \
        .where(F.col("place") <= top_words)
    described = ranked.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("topic_words"))
    table = sizes.join(described, "topic", "left").select(
        F.col("topic").alias("_topic"), "number", F.coalesce("topic_words", F.array().cast("array<string>")).alias("topic_words"), "posts", "avg_compound")
    return found.join(F.broadcast(table), F.col("topic").eqNullSafe(F.col("_topic"))).select(
        "post_id", F.col("number").alias("topic"), "topic_words", "posts", "avg_compound")
