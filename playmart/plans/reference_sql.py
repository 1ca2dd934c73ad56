"""Reference SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each constant is a complete query over the raw tables registered as views
under their own names (catalog_tracks, history_tracks, genre_tracks,
artist_meta, chart_entries, play_messages). They are written for clarity,
not speed, and serve as an independent statement of the results: the tests
run them on small tables and compare with the Spark jobs.

Shared steps are common table expressions composed below; NULL ordering is
always explicit because DuckDB sorts NULLs last by default.
"""

from playmart.sources.schemas import CATALOG_TRACKS, HISTORY_TRACKS


def _order_all(columns):
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in columns)


_MAIN_OTHERS = [f.name for f in CATALOG_TRACKS.fields if f.name != "id"]
_HIST_OTHERS = [f.name for f in HISTORY_TRACKS.fields if f.name != "id"]

# Count columns of the chart and how they are typed.
_BIGINTS = (
    "main_streams", "main_playlist_reach", "youtube_views", "youtube_likes",
    "tiktok_posts", "tiktok_likes", "tiktok_views", "youtube_playlist_reach",
    "deezer_playlist_reach", "pandora_streams", "soundcloud_streams", "shazam_counts",
)
_ROUNDED = (
    "main_playlist_count", "main_popularity", "apple_music_playlist_count",
    "airplay_spins", "siriusxm_spins", "deezer_playlist_count",
    "amazon_playlist_count", "pandora_track_stations", "tidal_popularity",
)


def _bigint(c):
    x = f"replace({c}, ',', '')"
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END AS {c}"


def _rounded(c):
    return f"TRY_CAST(round_even(TRY_CAST(replace({c}, ',', '') AS DOUBLE), 0) AS INTEGER) AS {c}"


def _release_day(c):
    full = f"(CASE WHEN length({c}) = 4 THEN {c} || '-01-01' WHEN length({c}) = 7 THEN {c} || '-01' ELSE {c} END)"
    parsed = f"CAST(try_strptime({full}, '%Y-%m-%d') AS DATE)"
    return (
        f"CASE WHEN regexp_full_match({full}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND year({parsed}) > 0 THEN {parsed} END"
    )


def _release_year(c):
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}') AND TRY_CAST(substr({c}, 1, 4) AS INTEGER) > 0 "
        f"THEN TRY_CAST(substr({c}, 1, 4) AS INTEGER) END"
    )


_RATIO = "CASE WHEN danceability > 0 AND NOT isnan(danceability) THEN energy / danceability END"
_DECADE = "CAST(floor(year / 10) * 10 AS INTEGER)"

MAIN_DEDUP_CTE = f"""main_dedup AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_order_all(_MAIN_OTHERS)}) AS _rn
        FROM catalog_tracks) WHERE _rn = 1)"""

HIST_DEDUP_CTE = f"""hist_dedup AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_order_all(_HIST_OTHERS)}) AS _rn
        FROM history_tracks) WHERE _rn = 1)"""

ENRICHED_CTE = f"""{MAIN_DEDUP_CTE},
{HIST_DEDUP_CTE},
enriched AS (
    SELECT m.id AS track_id, m.name AS track_name, m.album, m.album_id, m.artists, m.artist_ids,
        m.track_number, m.disc_number, m.explicit, m.danceability, m.energy, m.key, m.loudness,
        m.mode, m.speechiness, m.acousticness, m.instrumentalness, m.liveness, m.valence, m.tempo,
        m.duration_ms, m.time_signature, m.year, m.release_date, h.popularity,
        CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade,
        CASE WHEN m.danceability > 0 AND NOT isnan(m.danceability) THEN m.energy / m.danceability END AS energy_dance_ratio,
        h.id IS NOT NULL AS in_both_sources
    FROM main_dedup m LEFT JOIN hist_dedup h ON m.id = h.id)"""

STAGED_CHART_CTE = f"""staged_chart AS (
    SELECT track AS track_name, album_name, artist AS artist_name, release_date, isrc,
        {_rounded('all_time_rank')}, TRY_CAST(track_score AS DOUBLE) AS track_score,
        {', '.join(_bigint(c) for c in _BIGINTS)},
        {', '.join(_rounded(c) for c in _ROUNDED)},
        explicit_track
    FROM chart_entries)"""

_CHART_OTHERS = [
    c for c in ["track_name", "album_name", "artist_name", "release_date", "isrc", "all_time_rank", "track_score",
                *_BIGINTS, *_ROUNDED, "explicit_track"] if c != "main_streams"
]

MATCHED_CTE = f"""{ENRICHED_CTE},
{STAGED_CHART_CTE},
chart_best AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, lower(trim(track_name)) AS _tk, lower(trim(artist_name)) AS _ak,
            row_number() OVER (PARTITION BY lower(trim(track_name)), lower(trim(artist_name))
                ORDER BY main_streams DESC NULLS LAST, {_order_all(_CHART_OTHERS)}) AS _rn
        FROM staged_chart
        WHERE track_name IS NOT NULL AND artist_name IS NOT NULL) WHERE _rn = 1),
matched AS (
    SELECT e.*, c.main_streams, c.main_popularity AS streams_2024_popularity, c.youtube_views,
        c.tiktok_views, c.shazam_counts, c.apple_music_playlist_count, c.deezer_playlist_count,
        c._tk IS NOT NULL AS is_charting
    FROM enriched e LEFT JOIN chart_best c
        ON lower(trim(e.track_name)) = c._tk AND lower(trim(split_part(e.artists, ',', 1))) = c._ak)"""

BEST_GENRE_CTE = """best_genre AS (
    SELECT track_id, artist_genres AS genre FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id
            ORDER BY track_popularity DESC NULLS FIRST, artist_genres ASC NULLS FIRST) AS _rn
        FROM genre_tracks WHERE track_id IS NOT NULL) WHERE _rn = 1)"""

DIM_TRACK_CTE = f"""{MATCHED_CTE},
{BEST_GENRE_CTE},
dim_track AS (
    SELECT m.track_id, m.track_name, g.genre, m.explicit, m.is_charting, m.danceability, m.energy,
        m.loudness, m.speechiness, m.acousticness, m.instrumentalness, m.liveness, m.valence, m.tempo,
        m.duration_ms, m.time_signature, m.decade, coalesce(m.popularity, 0) AS popularity,
        m.energy_dance_ratio
    FROM matched m LEFT JOIN best_genre g ON m.track_id = g.track_id)"""

FACT_CTE = f"""fact_streams AS (
    SELECT md5(coalesce(track_id, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(CAST(date_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS stream_id,
        track_id, artist_name, date_id, play_count, popularity, chart_position, total_streams, is_charting
    FROM (
        SELECT track_id, artists AS artist_name, {_release_day('release_date')} AS date_id,
            CAST(1 AS INTEGER) AS play_count,
            CAST(coalesce(streams_2024_popularity, popularity, 0) AS INTEGER) AS popularity,
            CAST(0 AS INTEGER) AS chart_position,
            CAST(coalesce(main_streams, 0) AS BIGINT) AS total_streams, is_charting
        FROM matched WHERE track_id IS NOT NULL))"""

CREDITS_CTE = """credits AS (
    SELECT track_id, position, artist_name, popularity FROM (
        SELECT track_id, popularity,
            unnest(range(1, len(string_split(artists, ',')) + 1)) AS position,
            trim(unnest(string_split(artists, ','))) AS artist_name
        FROM enriched WHERE artists IS NOT NULL)
    WHERE artist_name <> '')"""

FEATURE_CTE = f"""{DIM_TRACK_CTE},
{FACT_CTE},
plays AS (SELECT track_id, sum(play_count) AS plays FROM fact_streams GROUP BY track_id),
feature_store AS (
    SELECT d.track_id, d.genre, d.danceability, d.energy, d.loudness, d.speechiness, d.acousticness,
        d.instrumentalness, d.liveness, d.valence, d.tempo, d.duration_ms,
        CAST(coalesce(p.plays, 0) AS INTEGER) AS rolling_30d_plays,
        CAST(CASE WHEN d.popularity >= 70 THEN 1 ELSE 0 END AS INTEGER) AS popularity_label
    FROM dim_track d LEFT JOIN plays p ON d.track_id = p.track_id)"""

_ZONE = "'(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$'"

EVENTS_CTE = f"""msgs AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM play_messages),
parsed AS (
    SELECT kafka_partition, kafka_offset, kafka_ts,
        json_extract_string(value, '$.event_id') AS event_id,
        json_extract_string(value, '$.user_id') AS user_id,
        json_extract_string(value, '$.track_id') AS track_id,
        json_extract_string(value, '$.event_type') AS event_type,
        CASE WHEN json_type(value, '$.duration_played') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(value, '$.duration_played') AS INTEGER) END AS duration_played,
        json_extract_string(value, '$.device_type') AS device_type,
        json_extract_string(value, '$.country') AS country,
        json_extract_string(value, '$.ts') AS ts
    FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
events AS (
    SELECT * FROM (
        SELECT *, make_timestamp(epoch_us(CASE WHEN regexp_matches(trim(ts), {_ZONE})
                THEN TRY_CAST(trim(ts) AS TIMESTAMPTZ) ELSE TRY_CAST(trim(ts) || 'Z' AS TIMESTAMPTZ) END)) AS event_ts
        FROM parsed) WHERE event_ts IS NOT NULL),
windows AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, track_id,
        count(*) FILTER (WHERE event_type = 'play') AS play_count,
        count(*) FILTER (WHERE event_type = 'skip') AS skip_count,
        count(*) FILTER (WHERE event_type = 'like') AS like_count
    FROM (SELECT *, make_timestamp(CAST(floor(epoch_us(event_ts) / 300000000) * 300000000 AS BIGINT)) AS window_start FROM events)
    GROUP BY window_start, track_id),
daily AS (
    SELECT track_id, CAST(window_start AS DATE) AS date_id,
        CAST(sum(play_count) AS BIGINT) AS play_count, CAST(sum(skip_count) AS BIGINT) AS skip_count,
        CAST(sum(like_count) AS BIGINT) AS like_count
    FROM windows WHERE track_id IS NOT NULL GROUP BY track_id, CAST(window_start AS DATE))"""

LANDED_CTE = f"""{EVENTS_CTE},
landed AS (
    SELECT event_id, user_id, track_id, event_type, duration_played, device_type, country, ts, event_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) AS _rn
        FROM events WHERE event_id IS NOT NULL) WHERE _rn = 1)"""

# ---------------------------------------------------------------------------

CLEAN_MAIN_CATALOG = f"""WITH {MAIN_DEDUP_CTE}
SELECT id AS track_id, name AS track_name, album, album_id, artists, artist_ids, track_number,
    disc_number, explicit, danceability, energy, loudness, speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, key, mode, duration_ms, time_signature, year,
    release_date, {_RATIO} AS energy_dance_ratio, {_DECADE} AS decade
FROM main_dedup"""

CLEAN_HISTORY_CATALOG = f"""WITH {HIST_DEDUP_CTE}
SELECT id AS track_id, name AS track_name, popularity, duration_ms, explicit, artists,
    id_artists AS artist_ids, release_date, danceability, energy, loudness, speechiness,
    acousticness, instrumentalness, liveness, valence, tempo, key, mode, time_signature,
    {_release_year('release_date')} AS release_year
FROM hist_dedup"""

MERGED_CATALOGUES = f"""WITH {MAIN_DEDUP_CTE}, {HIST_DEDUP_CTE}
SELECT coalesce(m.id, h.id) AS track_id,
    CASE WHEN m.id IS NOT NULL THEN m.name ELSE h.name END AS track_name,
    h.popularity, m.id IS NOT NULL AS in_main, h.id IS NOT NULL AS in_history
FROM (SELECT * FROM main_dedup WHERE id IS NOT NULL) m
FULL OUTER JOIN (SELECT * FROM hist_dedup WHERE id IS NOT NULL) h ON m.id = h.id"""

STAGED_CHART_ENTRIES = f"""WITH {STAGED_CHART_CTE}
SELECT track_name, album_name, artist_name, release_date, isrc, all_time_rank, track_score,
    {', '.join(_BIGINTS)}, {', '.join(_ROUNDED)}, explicit_track
FROM staged_chart"""

STAGED_GENRE_TRACKS = """SELECT track_id, track_name, track_number, track_popularity, explicit, artist_name,
    artist_popularity, artist_followers, artist_genres, album_id, album_name, album_release_date,
    album_total_tracks, upper(album_type) AS album_type, track_duration_min
FROM genre_tracks"""

PARSED_RELEASE_DATES = f"""SELECT release_date, {_release_year('release_date')} AS release_year,
    {_release_day('release_date')} AS release_day
FROM (SELECT release_date FROM catalog_tracks UNION SELECT release_date FROM history_tracks)
WHERE release_date IS NOT NULL"""

ARTIST_CREDITS = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE}
SELECT track_id, CAST(position AS INTEGER) AS position, artist_name FROM credits"""

DISTINCT_ARTIST_NAMES = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE}
SELECT DISTINCT artist_name FROM credits"""

ARTIST_STATS = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE}
SELECT artist_name, avg(popularity) AS avg_popularity, count(DISTINCT track_id) AS track_count
FROM credits GROUP BY artist_name"""

BEST_GENRE_PER_TRACK = f"""WITH {BEST_GENRE_CTE} SELECT track_id, genre FROM best_genre"""

TRACKS_WITH_CHART_MATCH = f"""WITH {MATCHED_CTE}
SELECT track_id, track_name, popularity, main_streams, streams_2024_popularity, youtube_views,
    tiktok_views, shazam_counts, apple_music_playlist_count, deezer_playlist_count, is_charting
FROM matched"""

DIM_TRACK = f"""WITH {DIM_TRACK_CTE} SELECT * FROM dim_track"""

FACT_STREAMS = f"""WITH {MATCHED_CTE}, {FACT_CTE} SELECT * FROM fact_streams"""

DIM_ARTIST = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE},
stats AS (
    SELECT artist_name, avg(popularity) AS avg_popularity, count(DISTINCT track_id) AS track_count
    FROM credits GROUP BY artist_name),
meta AS (
    SELECT * FROM (
        SELECT *, lower(trim(name)) AS _nk,
            row_number() OVER (PARTITION BY lower(trim(name)) ORDER BY followers DESC NULLS LAST, id ASC NULLS LAST) AS _rn
        FROM artist_meta WHERE name IS NOT NULL) WHERE _rn = 1)
SELECT md5(s.artist_name) AS artist_id, s.artist_name, m.genres AS artist_genres,
    CAST(coalesce(m.followers, 0) AS BIGINT) AS follower_count, CAST(s.track_count AS BIGINT) AS track_count,
    coalesce(s.avg_popularity, CAST(m.popularity AS DOUBLE), 0.0) AS avg_popularity
FROM stats s LEFT JOIN meta m ON lower(trim(s.artist_name)) = m._nk"""

DIM_DATE = """SELECT CAST(d AS DATE) AS date_id, CAST(d AS DATE) AS full_date,
    CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
    CAST(floor(year(d) / 10) * 10 AS INTEGER) AS decade, isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '1921-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS t(d)"""

DIM_PLATFORM = f"""WITH {STAGED_CHART_CTE}
SELECT md5(coalesce(track_name, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(artist_name, '_dbt_utils_surrogate_key_null_')) AS platform_id,
    track_name, artist_name, main_playlist_count AS in_main_playlists,
    apple_music_playlist_count AS in_apple_playlists, deezer_playlist_count AS in_deezer_playlists,
    tidal_popularity, main_streams, shazam_counts AS in_shazam_charts, tiktok_views, tiktok_posts,
    youtube_views, youtube_likes, pandora_streams, soundcloud_streams
FROM staged_chart"""

TOTAL_PLAYS_PER_TRACK = f"""WITH {FEATURE_CTE}
SELECT d.track_id, CAST(coalesce(p.plays, 0) AS BIGINT) AS total_plays
FROM dim_track d LEFT JOIN plays p ON d.track_id = p.track_id"""

GENRE_LABEL_INDEX = f"""WITH {FEATURE_CTE}
SELECT genre, count(*) AS rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, genre ASC) - 1 AS INTEGER) AS label_index
FROM feature_store WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre"""

DECADE_PROFILE = f"""WITH {DIM_TRACK_CTE}
SELECT decade, avg(popularity) AS pop, count(*) AS cnt FROM dim_track GROUP BY decade"""

TEMPO_HISTOGRAM = f"""WITH {DIM_TRACK_CTE}
SELECT CAST(floor(tempo / 10) * 10 AS DOUBLE) AS bin_start, count(*) AS tracks
FROM dim_track WHERE tempo IS NOT NULL AND NOT isnan(tempo) GROUP BY 1"""

TEMPO_QUARTILES = f"""WITH {DIM_TRACK_CTE}
SELECT quantile_cont(tempo, 0.25) AS q1, quantile_cont(tempo, 0.5) AS median,
    quantile_cont(tempo, 0.75) AS q3, min(tempo) AS min_tempo, max(tempo) AS max_tempo, count(*) AS n
FROM dim_track WHERE tempo IS NOT NULL AND NOT isnan(tempo)"""

TOP_GENRES = f"""WITH {DIM_TRACK_CTE}
SELECT CAST(row_number() OVER (ORDER BY volume DESC, genre ASC) AS INTEGER) AS rank, genre, volume FROM (
    SELECT genre, count(*) AS volume FROM dim_track WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre)
ORDER BY volume DESC, genre ASC LIMIT 10"""

PARSE_PLAY_MESSAGES = f"""WITH {EVENTS_CTE}
SELECT kafka_partition, kafka_offset, event_id, user_id, track_id, event_type, duration_played,
    device_type, country, ts, event_ts FROM events"""

BACKFILL_WINDOW_COUNTS = f"""WITH {EVENTS_CTE}
SELECT window_start, window_end, track_id, play_count, skip_count, like_count FROM windows"""

DAILY_EVENT_FACTS = f"""WITH {EVENTS_CTE} SELECT * FROM daily"""

ROLLING_30D_PLAYS = f"""WITH {EVENTS_CTE}
SELECT a.track_id, a.date_id, CAST(sum(b.play_count) AS BIGINT) AS rolling_30d_plays
FROM daily a JOIN daily b ON a.track_id = b.track_id AND b.date_id BETWEEN a.date_id - 30 AND a.date_id
GROUP BY a.track_id, a.date_id"""

RECENT_WINDOW_VOLUME = f"""WITH {EVENTS_CTE}
SELECT window_start, CAST(sum(play_count) AS BIGINT) AS volume FROM windows
GROUP BY window_start ORDER BY window_start DESC LIMIT 50"""

TRENDING_TRACKS = f"""WITH {EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY score DESC, track_id ASC NULLS LAST) AS INTEGER) AS rank, track_id, score
FROM (SELECT track_id, CAST(sum(play_count) AS BIGINT) AS score FROM windows GROUP BY track_id)
ORDER BY score DESC, track_id ASC NULLS LAST LIMIT 8"""

TRENDING_TRACKS_NAMED = f"""WITH {ENRICHED_CTE}, {EVENTS_CTE},
top AS ({TRENDING_TRACKS.split('WITH ' + EVENTS_CTE, 1)[1]})
SELECT t.rank, t.track_id, t.score, e.track_name, e.artists
FROM top t LEFT JOIN enriched e ON t.track_id = e.track_id"""

ARTIST_PLAY_TOTALS = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE}, {EVENTS_CTE},
per_track AS (
    SELECT track_id, sum(play_count) AS plays, sum(skip_count) AS skips, sum(like_count) AS likes
    FROM windows WHERE track_id IS NOT NULL GROUP BY track_id),
names AS (SELECT DISTINCT track_id, artist_name FROM credits WHERE track_id IS NOT NULL)
SELECT n.artist_name, CAST(sum(p.plays) AS BIGINT) AS plays, CAST(sum(p.skips) AS BIGINT) AS skips,
    CAST(sum(p.likes) AS BIGINT) AS likes
FROM names n JOIN per_track p ON n.track_id = p.track_id GROUP BY n.artist_name"""

GENRE_DAILY_PLAYS = f"""WITH {DIM_TRACK_CTE}, {EVENTS_CTE}
SELECT t.genre, d.date_id, CAST(sum(d.play_count) AS BIGINT) AS plays
FROM daily d JOIN dim_track t ON d.track_id = t.track_id GROUP BY t.genre, d.date_id"""

TRACK_SKIP_RATE = f"""WITH {EVENTS_CTE}
SELECT track_id, plays, skips, skips / (plays + skips) AS skip_rate FROM (
    SELECT track_id, CAST(sum(play_count) AS BIGINT) AS plays, CAST(sum(skip_count) AS BIGINT) AS skips
    FROM windows GROUP BY track_id) WHERE plays + skips > 0"""

PLATFORM_KPIS = f"""WITH {DIM_TRACK_CTE}, {EVENTS_CTE}
SELECT 'track_catalog' AS metric, (SELECT count(*) FROM dim_track) AS value
UNION ALL SELECT 'live_stream_volume', (SELECT count(*) FROM windows)
UNION ALL SELECT 'enriched_records', (SELECT count(*) FROM enriched)"""

LAND_PLAY_EVENTS = f"""WITH {LANDED_CTE} SELECT * FROM landed"""

STREAM_MONITOR = f"""WITH {LANDED_CTE}
SELECT count(*) AS total_events,
    count(*) FILTER (WHERE event_ts >= CAST(now() AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 10 MINUTE) AS recent_events,
    count(*) FILTER (WHERE event_ts >= CAST(now() AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 10 MINUTE) = 0 AS is_stale
FROM landed"""

CAPPED_CATALOG_LOAD = f"""SELECT * FROM catalog_tracks
ORDER BY id ASC NULLS FIRST, {_order_all(_MAIN_OTHERS)} LIMIT 300000"""

MODEL_KEY_TESTS = f"""WITH {FEATURE_CTE}, {CREDITS_CTE},
dim_platform AS ({DIM_PLATFORM.split('WITH ' + STAGED_CHART_CTE, 1)[1]}),
dim_date AS ({DIM_DATE}),
dim_artist AS (SELECT md5(artist_name) AS artist_id FROM (SELECT DISTINCT artist_name FROM credits)),
keys AS (
    SELECT 'dim_track' AS table_name, 'track_id' AS column_name, track_id AS k FROM dim_track
    UNION ALL SELECT 'fact_streams', 'stream_id', stream_id FROM fact_streams
    UNION ALL SELECT 'dim_artist', 'artist_id', artist_id FROM dim_artist
    UNION ALL SELECT 'dim_platform', 'platform_id', platform_id FROM dim_platform
    UNION ALL SELECT 'dim_date', 'date_id', CAST(date_id AS VARCHAR) FROM dim_date
    UNION ALL SELECT 'enrich_tracks', 'track_id', track_id FROM enriched
    UNION ALL SELECT 'tracks_with_chart_match', 'track_id', track_id FROM matched),
not_null AS (
    SELECT table_name, column_name, 'not_null' AS test, count(*) FILTER (WHERE k IS NULL) AS violations
    FROM keys GROUP BY table_name, column_name),
dups AS (
    SELECT table_name, column_name, count(*) FILTER (WHERE n > 1) AS violations
    FROM (SELECT table_name, column_name, k, count(*) AS n FROM keys WHERE k IS NOT NULL GROUP BY ALL)
    GROUP BY table_name, column_name),
uniq AS (
    SELECT nn.table_name, nn.column_name, 'unique' AS test, coalesce(d.violations, 0) AS violations
    FROM not_null nn LEFT JOIN dups d USING (table_name, column_name))
SELECT table_name, column_name, test, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (SELECT * FROM not_null UNION ALL SELECT * FROM uniq)
WHERE NOT (table_name = 'tracks_with_chart_match' AND test = 'unique')"""


def _gate(table_cte: str, table: str, rules: list[str]) -> str:
    return f"WITH {table_cte}\n" + "\nUNION ALL\n".join(r.format(t=table) for r in rules)


_EXISTS = "SELECT 'exists' AS rule, '{c}' AS column_name, 1.0 AS observed, true AS passed"
_NOT_NULL = (
    "SELECT 'not_null' AS rule, '{c}' AS column_name, "
    "CASE WHEN count(*) > 0 THEN count({c}) / count(*) ELSE 0.0 END AS observed, "
    "coalesce(CASE WHEN count(*) > 0 THEN count({c}) / count(*) ELSE 0.0 END >= {m}, false) AS passed FROM {{t}}"
)
_BETWEEN = (
    "SELECT 'between' AS rule, '{c}' AS column_name, "
    "count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) / nullif(count({c}), 0) AS observed, "
    "coalesce(count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) / nullif(count({c}), 0) >= {m}, true) AS passed FROM {{t}}"
)
_ROWS = "SELECT 'row_count' AS rule, NULL AS column_name, count(*) AS observed, count(*) >= {n} AS passed FROM {{t}}"

QUALITY_GATE_RAW = _gate(
    "raw AS (SELECT * FROM catalog_tracks)", "raw",
    [_EXISTS.format(c=c) for c in ("id", "name", "danceability", "energy", "tempo")]
    + [_NOT_NULL.format(c=c, m=1.0) for c in ("id", "name")]
    + [_BETWEEN.format(c="danceability", lo=0, hi=1, m=0.95), _BETWEEN.format(c="energy", lo=0, hi=1, m=0.95),
       _BETWEEN.format(c="tempo", lo=40, hi=250, m=0.90), _BETWEEN.format(c="loudness", lo=-60, hi=5, m=0.95),
       _ROWS.format(n=100000)],
)

QUALITY_GATE_STAGING = _gate(
    ENRICHED_CTE, "enriched",
    [_NOT_NULL.format(c="track_id", m=1.0),
     "SELECT 'unique' AS rule, 'track_id' AS column_name, count(track_id) - count(DISTINCT track_id) AS observed, "
     "count(track_id) = count(DISTINCT track_id) AS passed FROM {t}",
     _NOT_NULL.format(c="energy_dance_ratio", m=0.9)]
    + [f"SELECT 'type' AS rule, '{c}' AS column_name, 1.0 AS observed, true AS passed" for c in ("danceability", "energy", "loudness", "valence")]
    + [_ROWS.format(n=100000)],
)

QUALITY_GATE_MARTS = _gate(
    f"{MATCHED_CTE}, {FACT_CTE}", "fact_streams",
    [_NOT_NULL.format(c="stream_id", m=1.0), _NOT_NULL.format(c="track_id", m=1.0),
     _BETWEEN.format(c="play_count", lo=0, hi=10000000, m=1.0), _ROWS.format(n=1000)],
)

DEVICE_DAILY_PLAYS = f"""WITH {LANDED_CTE}
SELECT device_type, CAST(event_ts AS DATE) AS date_id,
    count(*) FILTER (WHERE event_type = 'play') AS plays,
    count(*) FILTER (WHERE event_type = 'skip') AS skips,
    count(*) FILTER (WHERE event_type = 'like') AS likes
FROM landed GROUP BY device_type, CAST(event_ts AS DATE)"""

COUNTRY_TOP_TRACKS = f"""WITH {LANDED_CTE}
SELECT country, rank, track_id, plays FROM (
    SELECT country, track_id, plays,
        CAST(row_number() OVER (PARTITION BY country ORDER BY plays DESC, track_id ASC) AS INTEGER) AS rank
    FROM (SELECT country, track_id, count(*) AS plays FROM landed
          WHERE event_type = 'play' AND country IS NOT NULL AND track_id IS NOT NULL
          GROUP BY country, track_id))
WHERE rank <= 5"""

DAILY_LISTENERS = f"""WITH {LANDED_CTE}
SELECT track_id, CAST(event_ts AS DATE) AS day, count(DISTINCT user_id) AS listeners
FROM landed WHERE track_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY track_id, CAST(event_ts AS DATE)"""

FEATURE_STORE = f"""WITH {FEATURE_CTE} SELECT * FROM feature_store"""

FEATURE_VECTORS = f"""WITH {FEATURE_CTE}
SELECT track_id,
    [CAST(danceability AS DOUBLE), energy, loudness, speechiness, acousticness, instrumentalness,
     liveness, valence, tempo, CAST(rolling_30d_plays AS DOUBLE)] AS features,
    popularity_label
FROM feature_store
WHERE danceability IS NOT NULL AND NOT isnan(danceability) AND energy IS NOT NULL AND NOT isnan(energy)
  AND loudness IS NOT NULL AND NOT isnan(loudness) AND speechiness IS NOT NULL AND NOT isnan(speechiness)
  AND acousticness IS NOT NULL AND NOT isnan(acousticness)
  AND instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)
  AND liveness IS NOT NULL AND NOT isnan(liveness) AND valence IS NOT NULL AND NOT isnan(valence)
  AND tempo IS NOT NULL AND NOT isnan(tempo) AND rolling_30d_plays IS NOT NULL"""

ENRICHED_TRACKS = f"""WITH {ENRICHED_CTE} SELECT * FROM enriched"""

ARTIST_DAILY_LISTENERS = f"""WITH {ENRICHED_CTE}, {CREDITS_CTE}, {LANDED_CTE}
SELECT c.artist_name, CAST(l.event_ts AS DATE) AS day, count(DISTINCT l.user_id) AS listeners
FROM landed l JOIN (SELECT DISTINCT track_id, artist_name FROM credits WHERE track_id IS NOT NULL) c
    ON l.track_id = c.track_id
WHERE l.user_id IS NOT NULL
GROUP BY c.artist_name, CAST(l.event_ts AS DATE)"""
