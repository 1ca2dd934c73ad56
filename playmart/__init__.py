"""playmart: music-catalogue and play-event analytics on Apache Spark.

The package loads and cleans track catalogues, builds a star schema, checks
data quality, counts play events in watermarked event-time windows, answers
catalogue and trend questions and trains popularity and genre models, all with
Spark's DataFrame, Structured Streaming and MLlib APIs.

Sub-packages:
    functions  Column -> Column helpers (parsers, keys, calendar attributes)
    sources    declared schemas, table readers, loaders, message encoders
    operators  reusable DataFrame -> DataFrame operators (dedup, top-k,
               quantiles, sampling, quality rules)
    plans      the staging, mart, feature and analytics models
    streaming  the play-event stream: windowed counts, landing, monitoring
    ml         feature assembly, training, metrics, model registry, scoring
"""

__version__ = "0.1.0"
