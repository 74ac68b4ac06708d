"""Sentiment labels and buckets from a compound score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label threshold of the compound score (fixed), and the default "Very" thresholds.
LABEL_THRESHOLD = 0.05
VERY_POSITIVE = 0.6
VERY_NEGATIVE = -0.6

# The five buckets in their display order, Very Negative first.
BUCKET_ORDER = ["Very Negative", "Negative", "Neutral", "Positive", "Very Positive"]
LABELS = ["Positive", "Neutral", "Negative"]


def label_of(compound: Column) -> Column:
    """>= 0.05 Positive, <= -0.05 Negative, otherwise Neutral (both bounds inclusive)."""
    return (F.when(compound >= LABEL_THRESHOLD, "Positive")
            .when(compound <= -LABEL_THRESHOLD, "Negative")
            .otherwise("Neutral"))


def bucket_of(compound: Column, very_positive: float = VERY_POSITIVE,
              very_negative: float = VERY_NEGATIVE) -> Column:
    """First match of: Very Positive, Positive, Very Negative, Negative, else Neutral."""
    return (F.when(compound >= very_positive, "Very Positive")
            .when(compound >= LABEL_THRESHOLD, "Positive")
            .when(compound <= very_negative, "Very Negative")
            .when(compound <= -LABEL_THRESHOLD, "Negative")
            .otherwise("Neutral"))


def mood_of(compound: Column) -> Column:
    """City mood: strict comparisons, so a mean of exactly 0.05 is neutral."""
    return (F.when(compound > LABEL_THRESHOLD, "positive")
            .when(compound < -LABEL_THRESHOLD, "negative")
            .otherwise("neutral"))
