"""Topics of posts: planted topics are found again, whatever the order and layout of the rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from civicmood.operators.topics import discover_topics

# Made up for the test: each topic has its own words, and all share the common ones.
TOPICS = {
    "transit": "tram bus platform ticket delay station driver route timetable ferry",
    "housing": "landlord rent lease deposit tenant heating flat mould agent eviction",
    "food": "ramen bakery menu waiter coffee brunch noodles dessert chef terrace",
    "parks": "dog pond bench squirrel picnic lawn oak playground jogging ducks",
    "crime": "theft police burglar camera stolen witness alarm bicycle report lock",
}
COMMON = "city today people really good bad anyone know think time long new old week".split()


def planted(spark):
    pick = random.Random(5)
    rows = []
    for i in range(1500):
        # A third of all posts share one topic.
        topic = "transit" if i % 3 == 0 else pick.choice(list(TOPICS))
        words = pick.choices(TOPICS[topic].split(), k=pick.randint(3, 9)) + pick.choices(COMMON, k=pick.randint(2, 12))
        pick.shuffle(words)
        rows.append((f"p{i}", topic, " ".join(words), 0.5 if topic == "food" else -0.25))
    blank = [("b1", None, None, 0.0), ("b2", None, " ", None), ("b3", None, "12 ok", 0.5)]
    return spark.createDataFrame(rows + blank, "post_id string, planted string, full_text string, compound double")


def test_planted_topics_are_found(spark):
    posts = planted(spark).cache()
    found = discover_topics(posts, topics=5).join(posts.select("post_id", "planted"), "post_id").collect()
    assert len(found) == 1503 and {r.topic for r in found} == set(range(6))
    right = 0
    for topic in range(1, 6):
        members = [r for r in found if r.topic == topic]
        name, hits = Counter(r.planted for r in members).most_common(1)[0]
        right += hits
        assert len(set(members[0].topic_words) & set(TOPICS[name].split())) >= 6
        assert members[0].posts == len(members)
    assert right >= 0.9 * 1500
    blank = [r for r in found if r.topic == 0]
    assert {r.post_id for r in blank} == {"b1", "b2", "b3"} and blank[0].topic_words == [] and blank[0].avg_compound == 0.25


def test_topics_do_not_depend_on_the_layout(spark):
    posts = planted(spark)
    one = discover_topics(posts.coalesce(1).orderBy("post_id"), topics=5)
    many = discover_topics(posts.repartition(9, F.xxhash64("full_text")), topics=5)
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_posts_without_words_form_one_topic(spark):
    posts = spark.createDataFrame([("a", None, None), ("b", "", 0.5)], "post_id string, full_text string, compound double")
    assert [(r.topic, r.posts, r.avg_compound) for r in discover_topics(posts).collect()] == [(0, 2, 0.5)] * 2
    assert discover_topics(posts.limit(0)).count() == 0
