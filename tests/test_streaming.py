"""Streaming jobs: the final state after consuming the stream equals the batch definition."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from comparing import diff, duck, same_rows
from podium.plans import ingest as I
from podium.plans import reports as R
from podium.streaming import jobs as J
from podium.streaming import live_report

DAILY_SQL = J.STREAMING_DAILY_APPEARANCES_SQL


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_streaming_report_equals_batch_report(spark, sf001):
    actual = _rows(J.streaming_performance_report(spark, sf001))
    expected = duck(sf001, R.PERFORMANCE_REPORT_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_appearances_leave_out_late_rows(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = _rows(J.streaming_daily_appearances(spark, root))
    expected = duck(root, DAILY_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_ingest_keeps_rows_of_each_chosen_message(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    feed = brute.rows(root, "standings_feed")
    actual = _rows(J.streaming_feed_ingest(spark, root))
    expected = brute.refreshed_fact([], feed)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_top8_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    chosen = brute.chosen_messages(brute.rows(root, "standings_feed"))
    expected = []
    import json

    for t, m in chosen.items():
        for i, e in enumerate(json.loads(m["payload"])["standings"], start=1):
            e = e if isinstance(e, dict) else {}
            rank = brute.typed(e.get("rank"), "int")
            if rank is not None and 1 <= rank <= 8:
                expected.append((t, m["revision"], i, rank, brute.typed(e.get("player"), "str"),
                                 brute.typed(e.get("deck"), "str")))
    actual = _rows(J.live_event_top8(spark, root))
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_change_log_equals_batch_merge(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = _rows(J.streaming_deck_changes_upsert(spark, root))
    expected = duck(root, I.DECK_DIM_UPSERT_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


def test_report_stream_resumes_from_checkpoint_without_double_counting(spark, sf001, tmp_path):
    store_dir = tmp_path / "store"
    fact = spark.read.parquet(f"{sf001}/tournaments_fact.parquet")
    spark.read.parquet(f"{sf001}/decks_dim.parquet").write.parquet(str(store_dir / "decks_dim.parquet"))
    stamps = fact.select(F.percentile_approx("loaded_at", [0.3, 0.6], 1000).alias("q")).first()["q"]
    chunks = [
        fact.where(F.col("loaded_at") <= stamps[0]),
        fact.where((F.col("loaded_at") > stamps[0]) & (F.col("loaded_at") <= stamps[1])),
        fact.where(F.col("loaded_at") > stamps[1]),
    ]
    table = str(store_dir / "tournaments_fact.parquet")
    checkpoint, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    for chunk in chunks[:2]:
        chunk.coalesce(1).write.mode("append").parquet(table)
    first = _rows(J.run_performance_report(spark, str(store_dir), checkpoint, sink))
    partial = chunks[0].unionByName(chunks[1])
    dim = spark.read.parquet(f"{sf001}/decks_dim.parquet")
    from podium.operators import stats as S

    assert same_rows(first, _rows(S.performance_report(partial, dim)))
    chunks[2].coalesce(1).write.mode("append").parquet(table)
    final = _rows(J.run_performance_report(spark, str(store_dir), checkpoint, sink))
    expected = duck(sf001, R.PERFORMANCE_REPORT_SQL)
    assert same_rows(final, expected), diff(final, expected)


def test_feed_stream_resumes_and_ignores_redeliveries(spark, sf001, tmp_path):
    store_dir = tmp_path / "store"
    table = str(store_dir / "standings_feed.parquet")
    feed = spark.read.parquet(f"{sf001}/standings_feed.parquet")
    cut = feed.approxQuantile("message_id", [0.5], 0.0)[0]
    first = feed.where(F.col("message_id") <= cut)
    # A made-up redelivery: an early message sent again under a new message id.
    top_id = feed.agg(F.max("message_id")).first()[0]
    copy = first.orderBy("message_id").limit(1).withColumn("message_id", F.lit(top_id + 1).cast("long"))
    second = feed.where(F.col("message_id") > cut).unionByName(copy)
    checkpoint, sink, quarantine = str(tmp_path / "ckpt"), str(tmp_path / "sink"), str(tmp_path / "quarantine")

    first.coalesce(1).write.mode("append").parquet(table)
    J.run_feed_ingest(spark, str(store_dir), checkpoint, sink, quarantine)
    second.coalesce(1).write.mode("append").parquet(table)
    final = _rows(J.run_feed_ingest(spark, str(store_dir), checkpoint, sink, quarantine))

    messages = brute.rows(sf001, "standings_feed")
    expected = brute.refreshed_fact([], messages)
    assert same_rows(final, expected), diff(final, expected)
    bad = [m for m in messages if brute.fault(m["payload"]) is not None]
    assert spark.read.parquet(quarantine).count() == len(bad)


def test_daily_appearances_route_late_rows_to_the_side_table(spark, sf001, tmp_path):
    checkpoint, sink, late = str(tmp_path / "ckpt"), str(tmp_path / "daily"), str(tmp_path / "late")
    J.run_daily_appearances(spark, sf001, checkpoint, sink, late)
    expected = duck(sf001, """
        SELECT count(*) FROM tournaments_fact
        WHERE date IS NOT NULL AND loaded_at > date + INTERVAL 31 DAY""")[0][0]
    assert expected > 0
    assert spark.read.parquet(late).count() == expected


def test_daily_appearances_do_not_depend_on_how_rows_lie_in_files(spark, sf0001, tmp_path):
    from podium.streaming import jobs

    root = str(tmp_path)
    for name in ("tournaments_fact", "decks_dim"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(4).write.parquet(f"{root}/{name}.parquet")
    whole = [tuple(r) for r in jobs.streaming_daily_appearances(spark, sf0001).collect()]
    split = [tuple(r) for r in jobs.streaming_daily_appearances(spark, root).collect()]
    assert same_rows(split, whole), diff(split, whole)


def refreshed_report(root: str, messages: list[dict]) -> list[tuple]:
    """The report over the stored results after all ``messages``, by plain Python and SQL."""
    con = duckdb.connect()
    con.execute("CREATE TABLE tournaments_fact (deck_id BIGINT, position INT, date DATE)")
    results = brute.refreshed_fact(brute.rows(root, "tournaments_fact"), messages)
    con.executemany("INSERT INTO tournaments_fact VALUES (?, ?, ?)", [r[:3] for r in results])
    con.execute(f"CREATE VIEW decks_dim AS SELECT * FROM read_parquet('{root}/decks_dim.parquet')")
    return con.execute(R.PERFORMANCE_REPORT_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_report_takes_back_what_corrections_replace(spark, data_root, folder, tmp_path):
    source, root = f"{data_root}/{folder}", str(tmp_path / "store")
    for name in ("tournaments_fact", "decks_dim"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    feed = spark.read.parquet(f"{source}/standings_feed.parquet")
    # Made-up messages: a correction without any entry, a newer revision that arrives first, and copies of all messages.
    row = feed.where("payload is not null and tournament_id is not null").orderBy("message_id").first().asDict()
    empty = row | {"message_id": 10**9, "revision": 99, "payload": '{"standings": []}'}
    late = row | {"message_id": 10**9 + 1, "revision": 98}
    extra = spark.createDataFrame([empty, late], feed.schema)
    copies = feed.withColumn("message_id", F.col("message_id") + 2 * 10**9)
    parts = [feed.where("message_id % 2 = 1").unionByName(extra), feed.where("message_id % 2 = 0"), copies]
    seen = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/standings_feed.parquet")
        seen += [r.asDict() for r in part.collect()]
        actual, expected = _rows(live_report.live_report_from_feed(spark, root)), refreshed_report(source, seen)
        assert same_rows(actual, expected), diff(actual, expected)
    home = J.stream_home(spark, "live_report", root, "standings_feed", ["tournaments_fact", "decks_dim"])
    versions = spark.read.json(f"{home}/report/_commits").count()
    assert versions == 4  # before any message, and one batch for each new file
    assert same_rows(_rows(live_report.live_report_from_feed(spark, root)), expected)
    assert spark.read.json(f"{home}/report/_commits").count() == versions
    bad = [m for m in seen if brute.fault(m["payload"])]
    assert spark.read.parquet(f"{home}/quarantine/data").count() == len(bad)


def test_registered_streams_resume(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("tournaments_fact", "decks_dim", "standings_feed", "deck_changes")}
    tables["decks_dim"].write.parquet(f"{root}/decks_dim.parquet")
    jobs = [J.streaming_performance_report, J.streaming_feed_ingest, J.streaming_deck_changes_upsert]
    whole = [_rows(job(spark, sf0001)) for job in jobs]
    for half in (0, 1):
        for name, key in (("tournaments_fact", "loaded_at"), ("standings_feed", "message_id"), ("deck_changes", "change_id")):
            tables[name].where(F.pmod(F.xxhash64(key), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        found = [_rows(job(spark, root)) for job in jobs]
    for actual, expected in zip(found, whole, strict=True):
        assert same_rows(actual, expected), diff(actual, expected)
    home = J.stream_home(spark, "stream_report", root, "tournaments_fact", ["decks_dim"])
    assert spark.read.json(f"{home}/report/_commits").count() == 2
