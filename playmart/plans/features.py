"""Feature store and the model-input views derived from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import AUDIO_FEATURES, MODEL_FEATURES, SEED, TEST_FRACTION
from playmart.functions import is_complete, threshold_label

FEATURE_STORE_COLUMNS = (
    "track_id", "genre", *AUDIO_FEATURES, "duration_ms", "rolling_30d_plays", "popularity_label",
)


def play_totals(facts: DataFrame, out: str = "total_plays") -> DataFrame:
    """All-time sum of `play_count` per track of the stream fact.

    Aggregated before it is joined to the tracks, so the join sees one row
    per track whatever the number of fact rows.
    """
    return facts.groupBy("track_id").agg(F.sum("play_count").alias(out))


def total_plays_per_track(tracks: DataFrame, facts: DataFrame) -> DataFrame:
    """Every track of the dimension with its total plays, 0 when it has none."""
    totals = play_totals(facts)
    return tracks.select("track_id").join(totals, on="track_id", how="left").select(
        "track_id", F.coalesce("total_plays", F.lit(0)).cast("bigint").alias("total_plays")
    )


def feature_store(tracks: DataFrame, facts: DataFrame) -> DataFrame:
    """One feature row per track of the dimension.

    Genre, audio features and duration are copied (NULL and NaN kept);
    `rolling_30d_plays` is the track's play total over `facts` (0 without
    rows); `popularity_label` is 1 when popularity is at least 70.
    """
    totals = play_totals(facts, "_plays")
    return (
        tracks.join(totals, on="track_id", how="left")
        .withColumns(
            {
                "rolling_30d_plays": F.coalesce("_plays", F.lit(0)).cast("int"),
                "popularity_label": threshold_label("popularity"),
            }
        )
        .select(*FEATURE_STORE_COLUMNS)
    )


def event_feature_store(tracks: DataFrame, daily: DataFrame, as_of: _dt.date | None = None, days: int = 30) -> DataFrame:
    """`feature_store` with plays from play events: each track's sum over the
    dates from `as_of` minus `days` to `as_of`, by default the latest date."""
    if as_of is None:
        as_of = daily.agg(F.max("date_id")).first()[0]
    last = F.lit(as_of).cast("date")
    return feature_store(tracks, daily.filter(F.col("date_id").between(F.date_sub(last, days), last)))


def complete_rows(features: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Rows with no NULL or NaN in any of `columns`."""
    return features.filter(is_complete(*columns))


def feature_vectors(features: DataFrame) -> DataFrame:
    """The ten model inputs of each complete row as one array of doubles."""
    return complete_rows(features).select(
        "track_id",
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"),
        "popularity_label",
    )


def split_fraction(key: str, seed: int = SEED) -> F.Column:
    """A uniform number in [0, 1) fixed by (seed, key): the split draw.

    Unlike `randomSplit`, the draw does not depend on partitioning or row
    order, so the same seed and rows always give the same split.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def with_split(df: DataFrame, key: str = "track_id", seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Adds `split` = 'test' for about `test_fraction` of rows, else 'train'."""
    return df.withColumn(
        "split", F.when(split_fraction(key, seed) < test_fraction, "test").otherwise("train")
    )


def train_test_split(features: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """`(track_id, split)` for every complete feature row."""
    return with_split(complete_rows(features), "track_id", seed, test_fraction).select("track_id", "split")
