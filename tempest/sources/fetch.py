"""Fetch current observations for a table of cities, on the executors.

Each active city is one request. Requests run inside ``mapInPandas`` so
that a long city list is spread over the cluster; the service's per-minute
call budget is divided among the partitions, and every request has a
timeout. The body is landed untouched, keyed by the *requested* name and the
body's ``dt`` (empty when the body has none), with the fetch time.

The transport is injected: :class:`HttpTransport` calls the service; any
callable ``name -> body text`` works, which is how tests and replays run
without a network.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.schemas import WEATHER_RAW

Transport = Callable[[str], str]


class HttpTransport:
    """GET ``base_url?q=<name>&units=metric&appid=<key>`` with a timeout.

    The key is sent as a query parameter but never stored in landed rows or
    error text.
    """

    def __init__(self, base_url: str, api_key: str, timeout_seconds: float = 10.0):
        self.base_url = base_url
        self.api_key = api_key
        self.timeout_seconds = timeout_seconds

    def __call__(self, name: str) -> str:
        query = urllib.parse.urlencode({"q": name, "units": "metric", "appid": self.api_key})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout_seconds) as resp:
                return resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as answer:  # the service's own words for 401, 404 or 429
            return answer.read().decode("utf-8", errors="replace")
        except Exception as exc:  # land the failure as a body, without the key
            message = str(exc).replace(self.api_key, "***")
            return '{"cod": "error", "message": %s}' % _json_string(message)


def _json_string(text: str) -> str:
    return json.dumps(text)


def _refused(body: str) -> bool:
    """Whether the service asks for fewer calls (status 429)."""
    try:
        answer = json.loads(body)
    except ValueError:
        return False
    return isinstance(answer, dict) and str(answer.get("cod")) == "429"


def land_responses(responses: DataFrame, fetched_at: _dt.datetime | None = None) -> DataFrame:
    """(requested_name, body[, fetched_at]) to landed rows ``doc_id, raw_json, updated_at``."""
    dt = F.try_variant_get(F.try_parse_json("body"), "$.dt", "bigint")
    when = (F.col("fetched_at") if "fetched_at" in responses.columns
            else F.lit(fetched_at).cast("timestamp_ntz"))
    return responses.select(
        F.concat(F.col("requested_name"), F.lit("_"), F.coalesce(dt.cast("string"), F.lit(""))).alias("doc_id"),
        F.col("body").alias("raw_json"), when.alias("updated_at"))


def fetch_observations(cities: DataFrame, transport: Transport, fetched_at: _dt.datetime,
                       calls_per_minute: float = 60.0, partitions: int = 4, retries: int = 3) -> DataFrame:
    """One request per active city, on the executors; returns landed rows.

    A request that the service refuses for too many calls is repeated up to
    ``retries`` times, after twice the pause each time. Repeats count towards the
    call budget, and the last answer is landed whatever it is.

    The result must be written before anything else reads it, or each Spark
    action would call the service again.
    """
    per_partition_gap = 60.0 * partitions / calls_per_minute

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = []
            for name in pdf["name"]:
                for attempt in range(retries + 1):
                    start = time.monotonic()
                    body = transport(name)
                    again = attempt < retries and _refused(body)
                    pause = per_partition_gap * 2 ** (attempt + 1 if again else 0) - (time.monotonic() - start)
                    time.sleep(max(0, pause))
                    if not again:
                        break
                bodies.append(body)
            yield pd.DataFrame({"requested_name": pdf["name"], "body": bodies})

    names = cities.where(F.col("active")).select("name").repartition(partitions)
    responses = names.mapInPandas(fetch, "requested_name string, body string")
    return land_responses(responses, fetched_at).select(*[f.name for f in WEATHER_RAW.fields])


def recorded_responses(raw: DataFrame) -> DataFrame:
    """The latest landed body per requested name: a replay of the service."""
    from tempest.functions.payload import requested_name
    return (raw.select(requested_name().alias("requested_name"), "updated_at", "raw_json")
            .groupBy("requested_name")
            .agg(F.max(F.struct("updated_at", "raw_json")).alias("_b"))
            .select("requested_name", F.col("_b.raw_json").alias("body")))


def replay_fetch(cities: DataFrame, raw: DataFrame, fetched_at: _dt.datetime) -> DataFrame:
    """Fetch every active city from recorded responses instead of the network.

    A city that was never answered gets the service's answer for unknown names.
    """
    active = cities.where(F.col("active")).select(F.col("name").alias("requested_name"))
    answers = active.join(recorded_responses(raw), "requested_name", "left").withColumn(
        "body", F.coalesce("body", F.lit('{"cod": "404", "message": "city not found"}')))
    return land_responses(answers, fetched_at)


def fetch_weather_observations_from_tables(spark, folder, fetched_at=_dt.datetime(2025, 12, 1)):
    """Replay one fetch round for the configured cities from the landed history."""
    from tempest.sources.tables import read_table
    return replay_fetch(read_table(spark, folder, "cities"), read_table(spark, folder, "weather_raw"),
                        fetched_at)
