"""Table schemas of the star load and the declared byte widths of their text columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

# Staging columns of a log record, in declared order (the path map fills them by position).
STAGING_EVENT_COLUMNS = [
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
    ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", L), ("session_id", L), ("song", S), ("status", I),
    ("ts", L), ("user_agent", S), ("user_id", I),
]

# Declared VARCHAR widths (bytes) of the staging event text columns.
STAGING_EVENT_WIDTHS = {
    "artist": 255, "auth": 50, "first_name": 255, "gender": 10, "last_name": 255,
    "level": 20, "location": 255, "method": 20, "page": 30, "song": 255, "user_agent": 255,
}

STAGING_SONG_COLUMNS = [
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
]

# Declared VARCHAR widths (bytes) of the staging song text columns, in checking order.
STAGING_SONG_WIDTHS = {
    "artist_id": 50, "artist_location": 255, "artist_name": 255, "song_id": 50, "title": 255,
}

TICKET_COLUMNS = [
    ("id", D), ("sporting_event_id", D), ("sport_location_id", D),
    ("seat_level", DecimalType(1, 0)), ("seat_section", S), ("seat_row", S), ("seat", S),
    ("ticketholder_id", D), ("ticket_price", DecimalType(8, 2)),
]

# Declared widths (bytes) of the ticket text columns.
TICKET_WIDTHS = {"seat_section": 15, "seat_row": 10, "seat": 10}


def struct(columns, widths: dict[str, int] | None = None, not_null: tuple[str, ...] = ()) -> StructType:
    """A schema whose fields carry the declared rules as metadata: ``max_bytes`` (a
    VARCHAR width in UTF-8 bytes) and ``not_null``. Writes through the warehouse's
    positional insert enforce them."""
    fields = []
    for n, t in columns:
        meta = {}
        if widths and n in widths:
            meta["max_bytes"] = widths[n]
        if n in not_null:
            meta["not_null"] = True
        fields.append(StructField(n, t, True, meta))
    return StructType(fields)


STAGING_EVENTS = struct([("staging_events_id", L)] + STAGING_EVENT_COLUMNS, STAGING_EVENT_WIDTHS, not_null=("staging_events_id",))
STAGING_SONGS = struct([("staging_songs_id", L)] + STAGING_SONG_COLUMNS, STAGING_SONG_WIDTHS, not_null=("staging_songs_id",))
TICKETS = struct(TICKET_COLUMNS, TICKET_WIDTHS,
                 not_null=tuple(n for n, _ in TICKET_COLUMNS if n != "ticketholder_id"))

# Declared widths (bytes) and NOT NULL columns of the star tables; primary keys count as NOT NULL.
SONGPLAYS = struct([
    ("songplay_id", L), ("start_time", TimestampNTZType()), ("user_id", I), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
], {"level": 256, "song_id": 100, "artist_id": 100, "location": 256, "user_agent": 256},
    not_null=("songplay_id", "user_id"))
USERS = struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)],
               {"first_name": 256, "last_name": 256, "gender": 256, "level": 256}, not_null=("user_id",))
SONGS = struct([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", I)],
               {"song_id": 100, "title": 255, "artist_id": 100}, not_null=("song_id", "artist_id"))
ARTISTS = struct([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)],
                 {"artist_id": 100, "name": 255, "location": 255}, not_null=("artist_id",))
TIME = struct([
    ("start_time", TimestampNTZType()), ("hour", I), ("day", I), ("week", I), ("month", I),
    ("year", I), ("weekday", I),
], not_null=("start_time",))

# Declared primary keys of the star tables.
PRIMARY_KEYS = {
    "artists": "artist_id", "users": "user_id", "songs": "song_id",
    "time": "start_time", "songplays": "songplay_id",
}
