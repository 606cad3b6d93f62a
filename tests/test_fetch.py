import datetime as dt
import time
import io
import json
import urllib.error
import urllib.request

from tempest.schemas import CITIES
from tempest.sources.fetch import HttpTransport, fetch_observations

NOW = dt.datetime(2025, 12, 1, 0, 15)


def fake_transport(name: str) -> str:
    # Made-up service answers for the test: one good body, one error without dt.
    if name == "Nowhere":
        return json.dumps({"cod": "404", "message": "city not found"})
    return json.dumps({"name": name.strip(), "dt": 1764547200, "main": {"temp": 20.5}})


def test_fetch_lands_one_row_per_active_city(spark):
    cities = spark.createDataFrame(
        [(1, "Lagos", "NG", 6.4, 3.4, 15, True), (2, "Nowhere", None, 0.0, 0.0, 15, True),
         (3, "Accra", "GH", 5.6, -0.2, 15, False)], CITIES)
    rows = fetch_observations(cities, fake_transport, NOW, calls_per_minute=1e6, partitions=2).collect()
    got = sorted((r.doc_id, r.updated_at) for r in rows)
    assert got == [("Lagos_1764547200", NOW), ("Nowhere_", NOW)]
    body = {r.doc_id: r.raw_json for r in rows}["Lagos_1764547200"]
    assert json.loads(body)["main"]["temp"] == 20.5


def test_error_answers_are_landed_as_sent(monkeypatch):
    body = '{"cod": "404", "message": "city not found"}'  # made up for the test

    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 404, "Not Found", {}, io.BytesIO(body.encode()))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert HttpTransport("http://weather.invalid", "made-up-key")("Nowhere") == body


def test_a_refused_request_is_repeated_within_the_budget(spark):
    calls = spark.sparkContext.accumulator(0)
    asked = {}

    def busy(name):
        # A made-up service that refuses every city twice.
        calls.add(1)
        asked[name] = asked.get(name, 0) + 1
        return '{"cod": 429, "message": "slow down"}' if asked[name] < 3 else '{"dt": 5, "name": "%s"}' % name

    cities = spark.createDataFrame([(1, "Lagos", True), (2, "Accra", True)], "city_id long, name string, active boolean")
    started = time.monotonic()
    rows = fetch_observations(cities, busy, dt.datetime(2025, 12, 1), calls_per_minute=600, partitions=1).collect()
    assert sorted(r.doc_id for r in rows) == ["Accra_5", "Lagos_5"]
    assert calls.value == 6 and time.monotonic() - started >= 6 * 0.1
    rows = fetch_observations(cities, lambda name: '{"cod": "429"}', dt.datetime(2025, 12, 1), 6000, 1, 1).collect()
    assert {r.raw_json for r in rows} == {'{"cod": "429"}'}
