"""Reference SQL (DuckDB dialect) of the report jobs, composed from the shared
steps of `reference_sql` and compared with the Spark jobs by the tests."""

from playmart.config import AUDIO_FEATURES
from playmart.plans.catalogue import SHARED_COLUMNS
from playmart.plans.reference_sql import CLEAN_HISTORY_CATALOG, CLEAN_MAIN_CATALOG, DIM_TRACK_CTE, EVENTS_CTE, LANDED_CTE

WEEKLY_TRACK_CHART = f"""WITH {EVENTS_CTE},
weekly AS (
    SELECT CAST(date_trunc('week', date_id) AS DATE) AS week_start, track_id, CAST(sum(play_count) AS BIGINT) AS plays
    FROM daily GROUP BY ALL HAVING sum(play_count) > 0),
chart AS (
    SELECT week_start, track_id, plays,
        CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id ASC) AS INTEGER) AS rank
    FROM weekly QUALIFY rank <= 100)
SELECT c.week_start, c.rank, c.track_id, c.plays, any_value(p.rank) AS previous_rank,
    min(h.rank) AS peak_rank, CAST(count(*) AS INTEGER) AS weeks_on_chart
FROM chart c JOIN chart h ON h.track_id = c.track_id AND h.week_start <= c.week_start
LEFT JOIN chart p ON p.track_id = c.track_id AND p.week_start = c.week_start - 7
GROUP BY c.week_start, c.rank, c.track_id, c.plays"""

LISTENER_RETENTION = f"""WITH {LANDED_CTE},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM landed WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS listeners, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

LISTENING_SESSIONS = f"""WITH {LANDED_CTE},
marked AS (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM landed WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM marked)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'play') AS plays, count(*) FILTER (WHERE event_type = 'skip') AS skips,
    count(DISTINCT track_id) AS tracks, CAST(coalesce(sum(duration_played), 0) AS BIGINT) AS duration_played
FROM numbered GROUP BY user_id, session"""

INGESTION_LATENCY = f"""WITH {EVENTS_CTE},
delays AS (SELECT CAST(make_timestamp(epoch_us(kafka_ts)) AS DATE) AS day, (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1000 AS ms FROM events)
SELECT day, count(*) AS messages, quantile_cont(ms, 0.5) AS median_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms,
    count(*) FILTER (WHERE ms > 600000) AS late_messages
FROM delays GROUP BY day"""

REJECTED_PLAY_MESSAGES = f"""WITH {EVENTS_CTE}
SELECT topic, kafka_partition, kafka_offset, value,
    CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_extract_string(value, '$.ts'), '') = '' THEN 'missing_ts'
         ELSE 'unreadable_ts' END AS reason
FROM msgs ANTI JOIN events USING (kafka_partition, kafka_offset)"""

EVENT_FEATURE_STORE = f"""WITH {DIM_TRACK_CTE}, {EVENTS_CTE},
plays AS (
    SELECT track_id, sum(play_count) AS plays FROM daily
    WHERE date_id >= (SELECT max(date_id) FROM daily) - 30 GROUP BY track_id)
SELECT d.track_id, d.genre, {', '.join('d.' + c for c in AUDIO_FEATURES)}, d.duration_ms,
    CAST(coalesce(p.plays, 0) AS INTEGER) AS rolling_30d_plays,
    CASE WHEN d.popularity >= 70 THEN 1 ELSE 0 END AS popularity_label
FROM dim_track d LEFT JOIN plays p ON d.track_id = p.track_id"""

SONG_VERSIONS = f"""WITH named AS (
    SELECT track_id, regexp_extract(artist_ids, '[A-Za-z0-9]+') AS artist, lower(trim(track_name, ' ')) AS title
    FROM ({CLEAN_MAIN_CATALOG}) WHERE track_id IS NOT NULL),
songs AS (
    SELECT track_id, CASE WHEN artist <> '' AND regexp_matches(title, '\\S') THEN artist || ' ' || title
                          ELSE ' ' || track_id END AS song FROM named)
SELECT track_id, min(track_id) OVER (PARTITION BY song) AS song_id, count(*) OVER (PARTITION BY song) AS versions FROM songs"""

ARTIST_COLLABORATIONS = f"""WITH credits AS (
    SELECT DISTINCT track_id, unnest(regexp_extract_all(artist_ids, '[A-Za-z0-9]+')) AS artist
    FROM ({CLEAN_MAIN_CATALOG}) WHERE track_id IS NOT NULL),
names AS (SELECT id, min(name) AS name FROM artist_meta GROUP BY id)
SELECT a.artist AS artist_a, b.artist AS artist_b, any_value(n.name) AS name_a, any_value(m.name) AS name_b, count(*) AS tracks
FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.artist < b.artist
LEFT JOIN names n ON n.id = a.artist LEFT JOIN names m ON m.id = b.artist GROUP BY a.artist, b.artist"""

CATALOGUE_DISAGREEMENTS = f"""WITH main AS ({CLEAN_MAIN_CATALOG}), history AS ({CLEAN_HISTORY_CATALOG})
""" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS tracks, count(*) FILTER (WHERE m."{c}" <> h."{c}") AS differing,
    count(*) FILTER (WHERE m."{c}" IS NULL AND h."{c}" IS NOT NULL) AS missing_in_main,
    count(*) FILTER (WHERE m."{c}" IS NOT NULL AND h."{c}" IS NULL) AS missing_in_history
FROM main m JOIN history h ON m.track_id = h.track_id""" for c in SHARED_COLUMNS)
