"""Names and defaults shared across the package.

Every threshold here is a default that the functions accept as a parameter.
"""

# The nine audio features carried by both catalogues, in catalogue order.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Model inputs, in order: the nine audio features and the play total.
MODEL_FEATURES = AUDIO_FEATURES + ("rolling_30d_plays",)

# Text that stands for NULL inside surrogate keys (dbt_utils convention).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Popularity at or above this value is labelled popular.
POPULAR_THRESHOLD = 70

# Play-event stream timing.
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"
TRIGGER_INTERVAL = "1 minute"
STALENESS_LIMIT_MINUTES = 10

# Version of the stream queries' state and sink layout. A checkpoint only
# resumes the query plan that wrote it, so a changed plan gets new folders.
STREAM_LAYOUT_VERSION = 3

# Freshness limits of the landed events, in minutes.
FRESHNESS_WARN_MINUTES = 120
FRESHNESS_ERROR_MINUTES = 360

# Event types counted per window.
PLAY, SKIP, LIKE = "play", "skip", "like"

# Calendar dimension span, both ends included.
CALENDAR_START = "1921-01-01"
CALENDAR_END = "2025-12-31"

# Models.
SEED = 42
TEST_FRACTION = 0.2
GENRE_MIN_LABELLED_ROWS = 50
