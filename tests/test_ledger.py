"""Each landing is read once, whatever stops a load."""

import json
from datetime import datetime, timedelta

import pytest

from voltaic.plans import ingest
from voltaic.schemas import BRONZE_DEMAND
from voltaic.sources import ledger as ledgers
from voltaic.sources.ledger import FEEDS, LandingLedger
from voltaic.sources.tables import bronze_view

START = datetime(2024, 3, 1)


def landings(spark, days):
    """Made-up responses: each day lands its own 24 hours and the 24 before; one a day can't be decoded."""
    rows = []
    for day in days:
        hours = [START + timedelta(hours=24 * day + h) for h in range(-24, 24)]
        data = [{"period": f"{t:%Y-%m-%dT%H}", "value": str(100 * day + 1)} for t in hours]
        rows.append((10 * day, "CAL", START + timedelta(days=day, hours=30), 200, json.dumps({"response": {"data": data}})))
        rows.append((10 * day + 1, "CAL", START + timedelta(days=day, hours=30), 200, "{"))
    return spark.createDataFrame(rows, "response_id long, region string, fetched_at timestamp, http_status int, body string")


@pytest.fixture()
def store(spark, scratch):
    readings = spark.createDataFrame([(START, "CAL", 7.0, START, "x"), (None, "CAL", 7.0, START, "x")], BRONZE_DEMAND)
    make = lambda: LandingLedger(spark, FEEDS["demand_payloads"], f"{scratch}/ledger", f"{scratch}/bronze")
    table = lambda: sorted((r.timestamp or START - timedelta(9), r.demand_mwh) for r in bronze_view(readings, f"{scratch}/bronze", BRONZE_DEMAND).collect())
    return make, readings, table


def entries(ledger):
    return {r.payload_id: (str(r.run_date), r.status, r.rows_decoded, r.rows_appended) for r in ledger.collect()}


def test_days_at_once_equal_days_one_by_one(spark, store, scratch):
    make, readings, table = store
    want = {0: ("2024-03-02", "loaded", 48, 47), 1: ("2024-03-02", "rejected", 0, 0), 10: ("2024-03-03", "loaded", 48, 24), 11: ("2024-03-03", "rejected", 0, 0)}
    assert entries(make().load(landings(spark, [0, 1]), readings)) == want
    both = table()
    single = LandingLedger(spark, FEEDS["demand_payloads"], f"{scratch}/ledger2", f"{scratch}/bronze2")
    single.load(landings(spark, [0]), readings)
    assert entries(single.load(landings(spark, [0, 1]), readings)) == want
    assert sorted((r.timestamp or START - timedelta(9), r.demand_mwh) for r in bronze_view(readings, f"{scratch}/bronze2", BRONZE_DEMAND).collect()) == both


def test_later_runs_decode_only_new_landings(spark, store, monkeypatch):
    make, readings, table = store
    make().load(landings(spark, [0]), readings)
    before, seen = table(), []
    decode = ledgers.FEEDS["demand_payloads"].decode
    feed = ledgers.Feed(**{**vars(FEEDS["demand_payloads"]), "decode": lambda p: (seen.extend(r.response_id for r in p.collect()), decode(p))[1]})
    again = make()
    again.feed = feed
    again.load(landings(spark, [0]), readings)
    assert seen == [] and table() == before
    again.load(landings(spark, [0, 1]), readings)
    assert seen == [10]


def test_a_stop_before_the_record_loses_and_repeats_nothing(spark, store, monkeypatch):
    make, readings, table = store

    def stop(rows, path, load):
        if "landings" in path:
            raise KeyboardInterrupt
        write(rows, path, load)

    write = ledgers.write_load
    monkeypatch.setattr(ledgers, "write_load", stop)
    with pytest.raises(KeyboardInterrupt):
        make().load(landings(spark, [0]), readings)
    monkeypatch.setattr(ledgers, "write_load", write)
    assert make().read().count() == 0
    # More has landed by the time of the second attempt.
    assert len(entries(make().load(landings(spark, [0, 1]), readings))) == 4
    assert len(table()) == len(set(table())) == 2 + 47 + 24


def test_decoded_rows_are_not_broadcast(spark, store, scratch):
    landings(spark, [0, 1]).write.parquet(f"{scratch}/landed")
    pending = spark.read.parquet(f"{scratch}/landed").selectExpr("*", "response_id AS payload_id", "to_date(fetched_at) AS run_date")
    dated = store[0]().decode_dated(pending)
    assert "BuildLeft" not in dated._jdf.queryExecution().executedPlan().toString()
    assert {(r.payload_id, str(r.run_date)) for r in dated.collect()} == {(0, "2024-03-02"), (10, "2024-03-03")}


def test_refresh_does_not_broadcast_all_weather(spark, small_dir, monkeypatch):
    plans, write = {}, ingest.overwrite_table

    def keep_plan(df, path):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path)

    monkeypatch.setattr(ingest, "overwrite_table", keep_plan)
    ingest.daily_refresh(spark, small_dir)
    assert "SortMergeJoin" in plans["ml_features"]
