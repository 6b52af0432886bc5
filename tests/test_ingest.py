"""Feed loading, registry merges, compaction and dashboard publishing."""

from __future__ import annotations

import logging

import duckdb
import pytest

import brute
from comparing import diff, duck, same_rows
from podium.operators.registry import connected_ids
from podium.plans import ingest as I
from podium.plans import reports as R
from podium.sources.store import Release
from podium.sources.tables import MissingTableError, scan_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_parse_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.feed_parse_standings(spark, root).collect()]
    expected = brute.parse_standings(brute.rows(root, "standings_feed"))
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_quarantine_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.feed_quarantine(spark, root).collect()]
    expected = [
        (m["message_id"], m["tournament_id"], m["received_at"], brute.fault(m["payload"]))
        for m in brute.rows(root, "standings_feed")
        if brute.fault(m["payload"]) is not None
    ]
    assert expected, "the folder should hold some malformed messages"
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_revision_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.feed_latest_revision(spark, root).collect()]
    expected = brute.latest_revision(brute.rows(root, "standings_feed"))
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_store_build_matches_plain_python_and_is_idempotent(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    fact = spark.read.parquet(f"{root}/tournaments_fact.parquet")
    feed = spark.read.parquet(f"{root}/standings_feed.parquet")
    first = I.build_results_store(fact, feed, Release(spark, str(tmp_path)))
    actual = [tuple(r) for r in first.collect()]
    expected = brute.refreshed_fact(brute.rows(root, "tournaments_fact"), brute.rows(root, "standings_feed"))
    assert same_rows(actual, expected), diff(actual, expected)
    second = I.build_results_store(first, feed, Release(spark, str(tmp_path)))
    assert same_rows([tuple(r) for r in second.collect()], actual)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deck_dim_upsert_matches_sql_and_reruns_stably(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.deck_dim_upsert(spark, root).collect()]
    expected = duck(root, I.DECK_DIM_UPSERT_SQL)
    assert same_rows(actual, expected), diff(actual, expected)
    dim = spark.read.parquet(f"{root}/decks_dim.parquet")
    changes = spark.read.parquet(f"{root}/deck_changes.parquet")
    once = I.upsert_registry(dim, changes, Release(spark, str(tmp_path)))
    twice = I.upsert_registry(once, changes, Release(spark, str(tmp_path)))
    assert twice.columns == dim.columns
    assert same_rows([tuple(r) for r in twice.select("deck_id", "deck").collect()], actual)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deck_dim_history_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.deck_dim_history(spark, root).collect()]
    expected = duck(root, I.DECK_DIM_HISTORY_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_dedup_compaction_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.fact_dedup_compaction(spark, root).collect()]
    expected = duck(root, I.FACT_DEDUP_COMPACTION_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deck_name_resolution_matches_union_find(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in I.deck_name_resolution(spark, root).collect()]
    expected = brute.name_components(brute.rows(root, "decks_dim"))
    assert same_rows(actual, expected), diff(actual, expected)


def test_dashboard_refresh_publishes_report_points_and_guides(spark, sf001, tmp_path):
    from podium.plans import reports as R

    points = I.refresh_dashboard(spark, sf001, str(tmp_path / "pub"))
    assert same_rows([tuple(r) for r in points.collect()], [tuple(r) for r in R.scatter_points(spark, sf001).collect()])
    from podium.sources.store import read_current

    report = read_current(spark, str(tmp_path / "pub" / "performance_report"))
    guides = read_current(spark, str(tmp_path / "pub" / "quadrant_thresholds"))
    assert same_rows([tuple(r) for r in report.collect()], duck(sf001, R.PERFORMANCE_REPORT_SQL))
    assert same_rows([tuple(r) for r in guides.collect()], duck(sf001, R.QUADRANT_THRESHOLDS_SQL))


def test_dashboard_refresh_stops_on_missing_table_before_publishing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="tournaments_fact"):
        I.refresh_dashboard(spark, str(tmp_path / "nowhere"), str(tmp_path / "pub"))
    assert not (tmp_path / "pub").exists()


def test_dashboard_refresh_warns_on_empty_report(spark, sf001, tmp_path, caplog):
    store_dir = tmp_path / "store"
    fact = spark.read.parquet(f"{sf001}/tournaments_fact.parquet").limit(0)
    fact.write.parquet(str(store_dir / "tournaments_fact.parquet"))
    spark.read.parquet(f"{sf001}/decks_dim.parquet").write.parquet(str(store_dir / "decks_dim.parquet"))
    with caplog.at_level(logging.WARNING):
        points = I.refresh_dashboard(spark, str(store_dir), str(tmp_path / "pub"))
    assert points.count() == 0
    assert "empty" in caplog.text
    from podium.sources.store import read_current

    guides = read_current(spark, str(tmp_path / "pub" / "quadrant_thresholds")).collect()
    assert len(guides) == 1 and guides[0]["mean_appearances"] is None


def test_numbers_out_of_range_do_not_cost_an_event_its_results(spark, tmp_path):
    """A valid message with a number no column can hold loads its other fields and replaces the event's rows."""
    # Made-up message: 1e400 is valid JSON, but no stored number; neither is an integer of 6,000 digits.
    payload = (
        '{"date": "2024-01-02", "standings": [{"rank": 1, "deck_id": 7, "wins": 1e400},'
        ' {"rank": 2, "deck_id": 8, "wins": 3, "losses": ' + "9" * 6000 + "}]}"
    )
    feed = spark.createDataFrame(
        [(1, 5, 1, None, payload)], "message_id long, tournament_id long, revision int, received_at timestamp, payload string"
    )
    stored = spark.createDataFrame(
        [(7, 4, None, 5, "ana", 1, 1, 1, None), (7, 1, None, 6, "ana", 1, 1, 1, None)],
        "deck_id long, position int, date date, tournament_id long, player string, wins int, losses int, draws int, loaded_at timestamp",
    )
    results = I.build_results_store(stored, feed, Release(spark, str(tmp_path)))
    rows = {(r["tournament_id"], r["position"], r["deck_id"], r["wins"], r["losses"]) for r in results.collect()}
    assert rows == {(6, 1, 7, 1, 1), (5, 1, 7, None, None), (5, 2, 8, 3, None)}
    assert not spark.read.parquet(f"{tmp_path}/feed_quarantine/data").count()


def nightly_expected(root: str) -> list[tuple]:
    """The report over the refreshed, compacted results and the merged registry, by plain Python and SQL."""
    results = {}
    for *result, loaded_at in brute.refreshed_fact(brute.rows(root, "tournaments_fact"), brute.rows(root, "standings_feed")):
        results[tuple(result)] = loaded_at
    con = duckdb.connect()
    con.execute("CREATE TABLE tournaments_fact (deck_id BIGINT, position INT, date DATE)")
    con.executemany("INSERT INTO tournaments_fact VALUES (?, ?, ?)", [r[:3] for r in results])
    con.execute("CREATE TABLE decks_dim (deck_id BIGINT, deck VARCHAR)")
    con.executemany("INSERT INTO decks_dim VALUES (?, ?)", duck(root, I.DECK_DIM_UPSERT_SQL))
    return con.execute(R.PERFORMANCE_REPORT_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_run_is_repeatable_and_readable_by_report_jobs(spark, data_root, folder, tmp_path, monkeypatch):
    root, published = f"{data_root}/{folder}", str(tmp_path / "published")
    read = lambda name: [tuple(r) for r in scan_table(spark, published, name).collect()]
    first = [tuple(r) for r in I.refresh_store(spark, root, published).collect()]
    expected = nightly_expected(root)
    assert same_rows(first, expected), diff(first, expected)
    assert [r[1:4:2] for r in first] == [r[1:4:2] for r in expected]
    assert same_rows([tuple(r) for r in R.performance_report(spark, published).collect()], expected)
    assert R.country_performance_report(spark, published).count()  # reads a table that no run replaces

    results, registry, quarantine = read("tournaments_fact"), read("decks_dim"), read("feed_quarantine")
    again = [tuple(r) for r in I.refresh_store(spark, root, published).collect()]
    assert same_rows(again, first)
    assert same_rows(read("tournaments_fact"), results) and same_rows(read("decks_dim"), registry)
    assert same_rows(read("feed_quarantine"), quarantine)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(I.S, "performance_report", stopped)
    with pytest.raises(RuntimeError):
        I.refresh_store(spark, f"{data_root}/sf0.01", published)
    assert same_rows(read("tournaments_fact"), results) and same_rows(read("performance_report"), first)


def test_a_long_chain_of_shared_names_is_one_deck(spark):
    """Each id shares one name with the next; an id without a name stays alone."""
    rows = [(i, f"name {j}") for i in range(1000) for j in (i, i + 1)] + [(5000, None)]
    found = connected_ids(spark.createDataFrame(rows, "deck_id long, deck string")).collect()
    assert {tuple(r)[1:] for r in found if r["deck_id"] < 1000} == {(0, 1000, 1001)}
    assert len(found) == 1001 and (5000, 5000, 1, 0) in {tuple(r) for r in found}
