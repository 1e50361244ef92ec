"""Declared schemas of the raw catalog tables and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven audio features, in the order every feature table stores them.
FEATURES = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Gender labels kept by label resolution, and their numeric codes.
FEMALE = "Female"
MALE = "Male"
LABELS = (FEMALE, MALE)
GENDER_CODES = {FEMALE: 1, MALE: 0}

TRACK_COLUMNS = ("Artist", "Gender", "SongID", "Popularity", "Year")
CATALOG_COLUMNS = TRACK_COLUMNS + FEATURES


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


ARTIST_RECORDS = _fields(
    ("record_id", T.LongType()),
    ("gid", T.StringType()),
    ("name", T.StringType()),
    ("sort_name", T.StringType()),
    ("gender", T.StringType()),
    ("artist_type", T.StringType()),
    ("area", T.StringType()),
    ("begin_year", T.IntegerType()),
    ("aliases", T.ArrayType(T.StringType())),
    ("last_updated", T.TimestampType()),
)

SEARCH_ITEM = _fields(
    ("id", T.StringType()),
    ("popularity", T.LongType()),
    ("artists", T.ArrayType(_fields(("name", T.StringType())))),
    ("album", _fields(("release_date", T.StringType()))),
)

SEARCH_RESPONSES = _fields(
    ("response_id", T.LongType()),
    ("query", T.StringType()),
    ("shard", T.IntegerType()),
    ("page_offset", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("error", T.StringType()),
    ("tracks", _fields(("items", T.ArrayType(SEARCH_ITEM)))),
)

AUDIO_FEATURES = _fields(*[(f, T.DoubleType()) for f in FEATURES])

FEATURE_RESPONSES = _fields(
    ("batch_id", T.LongType()),
    ("shard", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("song_ids", T.ArrayType(T.StringType())),
    ("error", T.StringType()),
    ("audio_features", T.ArrayType(AUDIO_FEATURES)),
)

TRACK_HITS = _fields(
    ("Artist", T.StringType()),
    ("Gender", T.StringType()),
    ("SongId", T.StringType()),
    ("Popularity", T.LongType()),
    ("Year", T.StringType()),
    ("shard", T.IntegerType()),
)

FEATURE_ROWS = _fields(
    ("SongID", T.StringType()),
    *[(f, T.DoubleType()) for f in FEATURES],
    ("shard", T.StringType()),
)

# The oldest lookup round stores the whole-number features as integers.
LEGACY_FEATURE_ROWS = _fields(
    ("SongID", T.StringType()),
    *[(f, T.LongType() if f in ("key", "mode") else T.DoubleType()) for f in FEATURES],
    ("shard", T.StringType()),
)

# Artist records delivered after the first dump: new records and new versions.
ARTIST_UPDATES = _fields(
    ("update_id", T.LongType()),
    ("delivery", T.IntegerType()),
    ("record_id", T.LongType()),
    ("name", T.StringType()),
    ("sort_name", T.StringType()),
    ("gender", T.StringType()),
    ("aliases", T.ArrayType(T.StringType())),
    ("last_updated", T.TimestampType()),
)

# Which artist record a track's credited name means.
TRACK_CREDITS = _fields(("SongId", T.StringType()), ("credit", T.StringType()), ("record_id", T.LongType()))

# What an audio-feature lookup can answer, one row per known track id.
FEATURE_SOURCE = _fields(("SongID", T.StringType()), *[(f, T.DoubleType()) for f in FEATURES])

RAW_TABLES = {
    "artist_updates": ARTIST_UPDATES,
    "track_credits": TRACK_CREDITS,
    "feature_source": FEATURE_SOURCE,
    "artist_records": ARTIST_RECORDS,
    "search_responses": SEARCH_RESPONSES,
    "feature_responses": FEATURE_RESPONSES,
    "track_hits": TRACK_HITS,
    "feature_rows": FEATURE_ROWS,
    "legacy_feature_rows": LEGACY_FEATURE_ROWS,
}
