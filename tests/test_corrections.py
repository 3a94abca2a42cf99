"""Corrections, versions and compaction of a store, against reference SQL over the tables and the accepted messages."""

from __future__ import annotations

import datetime as dt
import unicodedata
from contextlib import contextmanager, suppress

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_rows, data_dir
from vejrlake.functions.aggregate import duckdb_exact_avg
from vejrlake.plans import corrections, history, ingest
from vejrlake.plans.maintenance import new_store
from vejrlake.session import new_run_dir
from vejrlake.sources.tables import Tables

STATS = f"min(t) AS min_temp, max(t) AS max_temp, {duckdb_exact_avg('t')} AS avg_temp"
# Readings that count for a registered town, with null for temperatures that were never sent.
REPAIRED_SQL = f"""
WITH r AS (SELECT w.city_id, CAST(d.recorded_at AS DATE) AS day, d.id, d.temperature_celsius = -273 AS spoiled,
                  CASE WHEN d.temperature_celsius <> -273 THEN d.temperature_celsius END AS t
           FROM weather w JOIN weather_data d ON d.id = w.weather_data_id WHERE w.city_id IN (SELECT id FROM city))
SELECT city_id, day, count(DISTINCT CASE WHEN spoiled THEN id END) AS repaired, {STATS}
FROM r GROUP BY ALL HAVING count(CASE WHEN spoiled THEN 1 END) > 0"""
# Town-days that lose messages which arrived in the window, with what the other readings give.
WITHDRAWN_SQL = f"""
WITH r AS (SELECT w.city_id, CAST(d.recorded_at AS DATE) AS day, d.temperature_celsius AS t, false AS gone
           FROM weather w JOIN weather_data d ON d.id = w.weather_data_id WHERE w.city_id IN (SELECT id FROM city)
           UNION ALL SELECT city_id, recorded_date, temperature_celsius, received_at >= '2024-06-10' AND received_at < '2024-06-12' FROM accepted),
     kept AS (SELECT city_id, day, CASE WHEN NOT gone THEN t END AS t, gone FROM r)
SELECT city_id, day, count(*) FILTER (WHERE gone), count(*) FILTER (WHERE NOT gone), {STATS}
FROM kept GROUP BY ALL HAVING bool_or(gone)"""
# The report of each town-day on every arrival day, then only the days on which it changed.
VERSIONS_SQL = f"""
WITH days AS (SELECT DISTINCT city_id, recorded_date AS day, CAST(received_at AS DATE) AS seen FROM accepted),
     states AS (SELECT d.city_id, d.day, d.seen, {STATS} FROM days d
                JOIN (SELECT city_id, recorded_date AS day, CAST(received_at AS DATE) AS seen, temperature_celsius AS t FROM accepted) a
                  ON a.city_id = d.city_id AND a.day = d.day AND a.seen <= d.seen GROUP BY ALL),
     marked AS (SELECT *, lag(seen) OVER w IS NULL OR lag(min_temp) OVER w IS DISTINCT FROM min_temp
                  OR lag(max_temp) OVER w IS DISTINCT FROM max_temp OR lag(avg_temp) OVER w IS DISTINCT FROM avg_temp AS fresh
                FROM states WINDOW w AS (PARTITION BY city_id, day ORDER BY seen))
SELECT city_id, day, seen, lead(seen) OVER (PARTITION BY city_id, day ORDER BY seen), min_temp, max_temp, avg_temp FROM marked WHERE fresh"""


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def store(spark, small):
    """A store with its history, all messages and refreshed reports."""
    made = new_store(spark, small)
    ingest.refresh_touched(made, ingest.ingest_batch(made, Tables(spark, small).raw_messages, 0).touched)
    return made


@pytest.fixture(scope="module")
def sql(spark, small, store):
    """Runs reference SQL over the tables and ``accepted``, the readings of the store's messages."""
    path = new_run_dir(spark, "accepted")
    store.message_readings().write.parquet(path)
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data", "daily_report"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    con.execute(f"CREATE VIEW accepted AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return lambda text: as_rows(con.sql(text).fetchall())


def state(store) -> dict:
    """All a reader sees, to tell whether anything changed."""
    return {t: as_rows(store.read(t).collect()) for t in
            ("towns", "readings", "rejects", "daily_report", "monthly_avg_by_status", "monthly_extremes")}


class Undone(Exception):
    pass


@contextmanager
def trial(store):
    """Changes made inside are seen inside only."""
    with suppress(Undone), store.transaction():
        yield
        raise Undone


def test_missing_temperatures_are_cleared(spark, small, sql):
    rows = corrections.repair_missing_temperatures(spark, small).collect()
    assert rows and as_rows(rows) == sql(REPAIRED_SQL)


def test_clearing_again_finds_nothing_and_keeps_other_files(store):
    with trial(store):
        before = set(store.live_files("readings"))
        changed = corrections.clear_missing_temperatures(store).count()
        after = set(store.live_files("readings"))
        assert changed and len(before & after) > len(before) / 2
        assert corrections.clear_missing_temperatures(store).count() == 0
        assert set(store.live_files("readings")) == after


def test_withdrawn_messages_never_come_back(spark, small, sql, store):
    with trial(store):
        since, until = dt.datetime(2024, 6, 10), dt.datetime(2024, 6, 12)
        assert corrections.withdraw(store, since, until).count()
        before = state(store)
        assert corrections.withdraw(store, since, until).count() == 0
        ingest.refresh_touched(store, ingest.ingest_batch(store, Tables(spark, small).raw_messages, 7).touched)
        assert state(store) == before
    assert as_rows(corrections.withdraw_messages(spark, small).collect()) == sql(WITHDRAWN_SQL)


def test_replayed_messages_are_in_one_table_only(spark, small, store):
    raw = Tables(spark, small).raw_messages.select("message_id").distinct().count()
    with trial(store):
        rejects = {r.message_id: r.reject_reason for r in store.read("rejects").collect()}
        result = corrections.replay_rejects(store, 9)
        replayed = {r.id for r in result.accepted.collect()}
        left = {r.message_id for r in store.read("rejects").collect()}
        assert replayed and replayed <= {i for i, reason in rejects.items() if reason == "bad_status"}
        assert not replayed & left and replayed | left == set(rejects)
        statuses = {r.weather_status for r in result.accepted.select("weather_status").distinct().collect()}
        assert statuses == {"Sleet", "Unknown"}
        before = state(store)
        assert corrections.replay_rejects(store, 10).received == 0
        ingest.ingest_batch(store, Tables(spark, small).raw_messages, 11)
        assert state(store) == before
        assert store.message_readings().count() + len(left) == raw


def test_town_variants_merge_into_the_first(store):
    def plain(name):
        return unicodedata.normalize("NFC", name.strip().lower()).replace("o̸", "ø")

    towns = {r.id: r.name for r in store.towns().collect()}
    groups: dict[str, list[int]] = {}
    for i in sorted(towns):
        groups.setdefault(plain(towns[i]), []).append(i)
    kept = {i: ids[0] for ids in groups.values() for i in ids}
    rows = store.town_readings().select("source", "id", "city_id", "recorded_date").collect()
    counts: dict[int, set] = {}
    for r in rows:
        counts.setdefault(r.city_id, set()).add((r.source, r.id))
    with trial(store):
        got = corrections.merge_variants(store).collect()
        assert got and as_rows(got) == as_rows((i, towns[i], kept[i], len(counts.get(i, ()))) for i in towns if kept[i] != i)
        left = store.town_readings().select("source", "id", "city_id").collect()
        assert {tuple(r) for r in left} == {(r.source, r.id, kept[r.city_id]) for r in rows}
        assert {r.id for r in store.towns().collect()} == set(kept.values())
        extremes = store.report("monthly_extremes").collect()
        assert {c for r in extremes for c in (r.min_city_id, r.max_city_id)} <= set(kept.values())
        assert {r.city_id for r in store.report("daily_report").collect()} <= set(kept.values()) | ({r.city_id for r in rows} - set(kept))
        assert corrections.merge_variants(store).count() == 0


def test_deleting_a_town_keeps_unaffected_files(store):
    with trial(store):
        rare = store.town_readings().groupBy("city_id").count().orderBy("count", "city_id").first()["city_id"]
        before = set(store.live_files("readings"))
        corrections.delete_towns(store, [rare])
        assert len(before - set(store.live_files("readings"))) <= 5
        for table in ("readings", "daily_report", "report_parts"):
            assert store.read(table).where(F.col("city_id") == rare).isEmpty()


def test_compaction_changes_files_only(spark, small, store):
    today = dt.date(2024, 10, 31)

    def files():
        found: dict = {}
        for f in store.live_files("readings"):
            found[f.part] = found.get(f.part, 0) + 1
        return found

    with trial(store):
        rows, before = state(store), files()
        report = {r.recorded_date: (r.files_before, r.files_after) for r in store.compact(today).collect()}
        after = files()
        assert state(store) == rows
        assert report == {d: (n, 1) for d, n in before.items() if n > 1 and d < today}
        assert after == {d: 1 if d < today else n for d, n in before.items()}
        assert store.compact(today).isEmpty()
        ingest.ingest_batch(store, Tables(spark, small).raw_messages, 0)
        assert state(store) == rows


def test_versions_of_the_daily_report(spark, small, sql):
    got = as_rows(history.daily_report_history(spark, small).collect())
    assert got and got == sql(VERSIONS_SQL)


def test_an_unfinished_change_is_invisible(spark, store):
    before, files = state(store), store.live_files()
    with pytest.raises(ZeroDivisionError), store.transaction():
        corrections.clear_missing_temperatures(store)
        1 / 0
    assert store.live_files() == files and state(type(store)(spark, store.root)) == before
