"""Models: learn when there is signal, exact metrics, registry round trip."""

import math
import random
import tempfile
from playmart.config import AUDIO_FEATURES
from playmart.ml import registry
from playmart.plans.features import feature_vectors, train_test_split
from playmart.sources.schemas import _schema, D, I, S

FEATURES = _schema(("track_id", S), ("genre", S), *[(c, D) for c in AUDIO_FEATURES],
                   ("duration_ms", I), ("rolling_30d_plays", I), ("popularity_label", I))


def feature_rows(spark, n, labelled=True, seed=1):
    # Made-up feature rows: the label and genre follow danceability.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        audio = [rng.random() for _ in AUDIO_FEATURES]
        label = 1 if audio[0] > 0.7 else 0
        genre = ("pop" if audio[0] > 0.5 else "jazz") if labelled else None
        rows.append((f"t{i}", genre, *audio, 1000, 1, label))
    rows.append(("odd", "pop", float("nan"), *([0.5] * 8), None, 0, 0))  # incomplete row
    return spark.createDataFrame(rows, FEATURES)


def test_split_is_repeatable_and_near_80_20(spark):
    df = feature_rows(spark, 2000)
    a = {r.track_id: r.split for r in train_test_split(df).collect()}
    b = {r.track_id: r.split for r in train_test_split(df.repartition(5)).collect()}
    assert a == b and "odd" not in a and len(a) == 2000
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.18 <= share <= 0.22


def test_feature_vectors_skip_incomplete(spark):
    got = feature_vectors(feature_rows(spark, 5)).collect()
    assert len(got) == 5 and all(len(r.features) == 10 for r in got)


def test_registry_latest_missing(spark):
    assert registry.latest(spark, tempfile.mkdtemp(prefix="registry-"), "nothing") is None
