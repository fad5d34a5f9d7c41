"""Tests for streaming jobs on hand-written batches, with a simulated crash and restart after the second batch."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtledger import schemas
from courtledger.session import session_settings
from courtledger.streaming.averages import SeasonAverages
from courtledger.streaming.ingest import (
    BoxScoreIngest,
    PlayerUpsert,
    ScorerFileIngest,
    scorer_file_stream,
)
from courtledger.streaming.monitors import (
    ARRIVALS,
    ConflictAlerts,
    FeedHealth,
    GameMatching,
    match_headers,
)
from courtledger.streaming.runtime import StreamJob, read_landing_stream
from tests.feeds import (
    NOON,
    create_arrow_table,
    df_from_dicts,
    header,
    line,
    listed,
    response,
    df_from_tuples,
)


def at(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


class Feed:
    """A Parquet streaming source and the batches to write to its input directory."""

    def __init__(self, spark, folder, table: schemas.Table, *batches: list[dict]):
        self.inbox = folder / f"inbox-{table.name}"
        self.table = table
        self.deliveries = batches
        self.inbox.mkdir()
        self.stream = read_landing_stream(spark, str(self.inbox), table)

    def land(self, batch_id: int) -> None:
        pq.write_table(
            create_arrow_table(self.table, self.deliveries[batch_id]),
            self.inbox / f"{batch_id}.parquet",
        )


class ScorerFeed:
    def __init__(self, spark, folder, *file_contents: str):
        self.inbox = folder / "inbox"
        self.files = file_contents
        self.inbox.mkdir()
        self.stream = scorer_file_stream(spark, str(self.inbox))

    def land(self, batch_id: int) -> None:
        (self.inbox / f"{batch_id}.csv").write_bytes(self.files[batch_id].encode())


def run_with_crash_and_restart(job: StreamJob, *feeds) -> list[tuple]:
    """Run the job over three batches, crashing after the second, and return the result rows.

    The second batch is written but its offsets are not committed, so the restart must replay it.
    """
    streams = [feed.stream for feed in feeds]
    store_batch = job.store_batch

    def store_and_crash(batch_df, batch_id: int) -> None:
        store_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    for batch_id, batch_handler in enumerate(
        [store_batch, store_and_crash, store_batch]
    ):
        for feed in feeds:
            feed.land(batch_id)
        job.store_batch = batch_handler
        if batch_handler is store_and_crash:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.catch_up(*streams)
        else:
            job.catch_up(*streams)
    return listed(job.result())


@pytest.fixture
def games(spark):
    rows = [
        {"game_id": "1", "season": "2020", "season_type": "regular"},
        {"game_id": "2"},
        {"game_id": "3"},
    ]
    return df_from_dicts(
        spark,
        schemas.GAME_BASICS,
        [{**row, "game_date_est": date(2021, 5, 30)} for row in rows],
    )


def test_ingest_removes_duplicates_but_keeps_distinct_versions(spark, tmp_path):
    original = line("1", "10", "a")
    too_long = line("1", "10", "b", mins="123456789")
    batches = (
        [original, original],
        [
            {**original, "landed_at": at(-90_000), "nickname": "None"},
            {**original, "pts": "2.0"},
            too_long,
            too_long,
        ],
        [{**original, "pts": "2.0", "landed_at": at(90_000)}, line(None, "10", "a")],
    )
    job = BoxScoreIngest(spark, str(tmp_path))
    stored_rows = run_with_crash_and_restart(
        job, Feed(spark, tmp_path, schemas.LANDED_BOX_SCORES, *batches)
    )
    assert [(row[0], row[-2]) for row in stored_rows] == [
        ("1", "0.0"),
        ("1", "2.0"),
        ("None", "0.0"),
    ]
    assert (
        listed(job.quarantine.read().select("player_name", "reason"))
        == [("Pat O'Hara", "too_long")] * 2
    )
    assert [len(digest) for _, digest in listed(job.seen.read())] == [32] * 3


def test_running_job_processes_backlog_in_bounded_batches(spark, tmp_path):
    batches = [[line("1", "10", "a"), line("1", "10", player)] for player in "bcd"]
    feed = Feed(spark, tmp_path, schemas.LANDED_BOX_SCORES, *batches)
    for batch_id in range(3):
        feed.land(batch_id)
    job = BoxScoreIngest(spark, str(tmp_path))
    query = job.start(
        read_landing_stream(spark, str(feed.inbox), feed.table, batch_bytes=1),
        every="1 second",
        partitions=2,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [job.staged.batch(batch_id).count() for batch_id in range(3)] == [2, 1, 1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_scorer_files_are_ingested_once_with_original_line_numbers(spark, tmp_path):
    long_file = "\n".join(
        ["header", *(f"{i % 7},10" for i in range(900)), '"unclosed', "", "," * 29]
    )
    job = ScorerFileIngest(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        file_stats = run_with_crash_and_restart(
            job,
            ScorerFeed(
                spark, tmp_path, "\ufeffonly a header\n", long_file, "h\r\n1\r\n1\r\n"
            ),
        )
    assert [row[1:] for row in file_stats] == [
        (1, 1, 0, 0, 0),
        (904, 2, 900, 2, 7),
        (3, 1, 2, 0, 1),
    ]
    assert job.staged.read().count() == 902
    assert listed(job.quarantine.read().select("line_no", "verdict")) == [
        (902, "bad_quotes"),
        (904, "too_many_fields"),
    ]


def test_prenumbered_lines_are_validated_without_splitting(spark, tmp_path):
    schema = schemas.SCORER_LINES.without("file_id").plus(schemas.Field("file_path"))
    texts = {2: "1,10", 3: '2,"a\rb"', 9: '2,"a\nb"'}
    batches = (
        [{"file_path": "sent", "line_no": line_no, "line_text": text}]
        for line_no, text in texts.items()
    )
    job = ScorerFileIngest(spark, str(tmp_path))
    assert run_with_crash_and_restart(job, Feed(spark, tmp_path, schema, *batches)) == [
        ("sent", 3, 0, 3, 0, 2)
    ]
    assert listed(job.staged.read().select("team_id")) == [
        ("10",),
        ("a\nb",),
        ("a\rb",),
    ]


def test_player_upsert_applies_only_newer_usable_responses(spark, tmp_path):
    batches = (
        [response(5, "1", at(1), JERSEY="kept"), response(6, "2", JERSEY="old")],
        [
            response(7, "1", JERSEY="stale"),
            response(8, "2", at(9), text="<html>"),
            response(9, "unlisted"),
        ],
        [
            response(4, "1", at(1), JERSEY="lower id"),
            response(10, "2", JERSEY="higher id"),
        ],
    )
    job = PlayerUpsert(
        spark,
        str(tmp_path),
        df_from_tuples(spark, "player_id string", [("1",), ("2",), ("2",)]),
        2022,
    )
    stored_rows = run_with_crash_and_restart(
        job, Feed(spark, tmp_path, schemas.PLAYER_PAYLOADS, *batches)
    )
    assert [(row[0], row[3], row[-2]) for row in stored_rows] == [
        ("1", "kept", 5),
        ("2", "higher id", 10),
    ]
    assert listed(job.quarantine.read().select("response_id", "verdict")) == [
        (8, "not_json")
    ]


def test_season_averages_use_latest_box_score_version(spark, tmp_path, games):
    batches = (
        [line("1", "10", "a", pts="9.0"), line("2", "10", "a", pts="7.0")],
        [
            line("1", "20", "a", pts="4.0", landed_at=at(1)),
            line("3", "10", "a", mins=None, pts="50.0"),
        ],
        [
            line("1", "10", "a", pts="99.0", landed_at=at(-1)),
            line("2", "10", "a", pts="10.0"),
            line("4", "10", "a"),
        ],
    )
    feed = Feed(spark, tmp_path, schemas.LANDED_BOX_SCORES, *batches)
    assert run_with_crash_and_restart(
        SeasonAverages(spark, str(tmp_path), games), feed
    ) == [
        ("a", None, None, "10", 2, 5.0, 0.0, 0.0),
        ("a", "2020", "regular", "20", 1, 4.0, 0.0, 0.0),
    ]


def test_conflict_alerts_fire_only_when_normalized_values_differ(spark, tmp_path):
    batches = (
        [
            line("1", "10", "a", landed_at=at(5)),
            line("1", "10", "b", fg_pct="0.5"),
            line("1", "10", "c", mins=""),
        ],
        [
            line("1", "10", "a", pts="2.0", landed_at=at(9000)),
            line("1", "10", "b", fg_pct="0.50001", nickname="B"),
        ],
        [
            line("1", "10", "a"),
            line("1", "20", "a", landed_at=at(7)),
            line("1", "10", "c", mins=None, pts="7.0"),
        ],
    )
    feed = Feed(spark, tmp_path, schemas.LANDED_BOX_SCORES, *batches)
    assert run_with_crash_and_restart(ConflictAlerts(spark, str(tmp_path)), feed) == [
        ("1", "a", 3, NOON, at(7))
    ]


def test_headers_match_box_scores_across_batches(spark, tmp_path):
    header_batches = (
        [header("1"), header("")],
        [header("1")],
        [header("2"), header("3")],
    )
    box_score_batches = (
        [line("2", "10", "a", landed_at=at(6)), line("", "10", "a")],
        [line("1", "10", "a", landed_at=at(1))] * 2,
        [
            line("1", "10", "a", landed_at=at(-6)),
            line("1", "10", "a", landed_at=at(6.001)),
        ],
    )
    feeds = Feed(spark, tmp_path, schemas.LANDED_GAMES, *header_batches), Feed(
        spark, tmp_path, schemas.LANDED_BOX_SCORES, *box_score_batches
    )
    matches = run_with_crash_and_restart(GameMatching(spark, str(tmp_path)), *feeds)
    assert matches == [
        ("1", NOON, 3, at(-6)),
        ("2", NOON, 1, at(6)),
        ("3", NOON, 0, None),
    ]


def test_header_matching_on_hot_key_equals_brute_force_join(spark):
    rng = random.Random(11)
    # Cover both daylight saving time transitions in Berlin and the start of the Unix epoch.
    start_times = [
        datetime(2021, 3, 27),
        datetime(2021, 10, 30),
        datetime(1969, 12, 31),
    ]
    timestamps = [
        rng.choice(start_times)
        + timedelta(hours=rng.randrange(60), microseconds=rng.choice([0, 0, 1]))
        for _ in range(400)
    ]
    arrivals = [
        ("hot", ts, rng.random() < 0.6, rng.choice([0, 0, 0, 1, 3]))
        for ts in timestamps
    ]

    def compute_expected_row(header_at: datetime) -> tuple:
        matches = [
            (ts, count)
            for _, ts, _, count in arrivals
            if count and abs(ts - header_at) <= timedelta(hours=6)
        ]
        return (
            "hot",
            header_at,
            sum(count for _, count in matches),
            min(matches)[0] if matches else None,
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        actual = listed(match_headers(df_from_tuples(spark, ARRIVALS.ddl, arrivals)))
    assert actual == [
        compute_expected_row(ts)
        for ts in sorted({ts for _, ts, has_header, _ in arrivals if has_header})
    ]


def test_feed_health_counts_each_row_in_seven_sliding_windows_even_when_late(
    spark, tmp_path, games
):
    batches = (
        [line("1", "10", "a", landed_at=at(12))],
        [line("unknown", "10", "a"), line("unknown", "10", "a", mins="123456789")],
        [line("1", "10", "a", landed_at=at(11.99))],
    )
    feed = Feed(spark, tmp_path, schemas.LANDED_BOX_SCORES, *batches)
    assert run_with_crash_and_restart(
        FeedHealth(spark, str(tmp_path), games), feed
    ) == [
        (date(2021, 5, 26), 3, 1, 1, 0),
        *((date(2021, 5, 27) + timedelta(days=days), 4, 1, 1, 1) for days in range(6)),
        (date(2021, 6, 2), 1, 0, 0, 1),
    ]
