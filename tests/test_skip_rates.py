"""How often songs are skipped, on a few invented plays."""

from starforge.plans.activity import song_skip_rates

HOUR = 3_600_000


def test_plays_end_at_the_next_later_play_of_their_session(spark):
    plays = [  # session, ts, song, length, page
        (1, HOUR - 20_000, "a", 100.0, "NextSong"),  # cut short after 30 s, in the next hour
        (1, HOUR - 15_000, "x", 100.0, "Thumbs Up"),
        (1, HOUR + 10_000, "b", 50.0, "NextSong"),   # both of one moment end with the next one
        (1, HOUR + 10_000, "a", 40.0, "NextSong"),
        (1, HOUR + 60_000, None, 10.0, "NextSong"),
        (1, 5 * HOUR, "c", 10.0, "NextSong"),        # the last play has no end
        (2, HOUR + 20_000, "b", 10.0, "NextSong"),
    ]
    rows = [("f", i, *p) for i, p in enumerate(plays)]
    log = spark.createDataFrame(rows + rows[:1], "src_file string, src_line int, session_id long, ts long, song string, length double, page string")
    assert {tuple(r) for r in song_skip_rates(log).collect()} == {("a", 2, 1, 0.5, 0.65), ("b", 1, 0, 0.0, 1.0)}
    assert song_skip_rates(log.limit(0)).count() == 0
