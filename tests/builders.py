"""Test data builders. All coins, prices and malformed files here are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.session import create_local_dataframe
from candlewick.sources.feeds import CANDLES, CHARTS, FEEDS, GLOBAL, MARKETS, TRENDING

START_TIME = datetime(2025, 4, 1, tzinfo=UTC)
LANDING_FILES_SCHEMA = "file_path string, content string, modified_at timestamp"
RESPONSES_SCHEMA = (
    "response_id bigint, pipeline_run_id string, run_started_at timestamp, "
    "source_endpoint string, coin_id string, http_status int, body string, attempt int"
)
CURSORS_SCHEMA = (
    "source_table string, last_processed_ts timestamp, updated_at timestamp"
)

_file_counter = count()


def timestamp_at(days=0, hours=0, seconds=0):
    return START_TIME + timedelta(days=days, hours=hours, seconds=seconds)


def to_local_naive(timestamp):
    """Convert a timestamp to a naive datetime in the local time zone, as Spark returns it."""
    return timestamp.astimezone().replace(tzinfo=None)


def date_at(days):
    return timestamp_at(days=days).date()


def to_epoch_millis(timestamp):
    return timestamp.timestamp() * 1000


def make_envelope(payload, load=0, coin=None, **fields):
    """Build a bronze row loaded `load` days after START_TIME, by default from a unique file."""
    path = (
        fields.pop("source_file_path", None) or f"file_{next(_file_counter):06d}.json"
    )
    return {
        "source_file_path": path,
        "source_file_name": path,
        "bronze_loaded_at": timestamp_at(days=load),
        "ingestion_timestamp": timestamp_at(days=load).isoformat(),
        "pipeline_run_id": f"run-{load}",
        "source_endpoint": "feed",
        "coin_id": coin,
        "payload": payload,
        **fields,
    }


def make_quote(coin, days=0, **fields):
    return {
        "id": coin,
        "symbol": coin,
        "name": coin,
        "last_updated": timestamp_at(days=days).isoformat(),
        "current_price": 1.0,
        "market_cap": 100.0,
        **fields,
    }


def make_candle(hours, close=1.0):
    return [to_epoch_millis(timestamp_at(hours=hours)), close, close, close, close]


def chart(points):
    """Build a chart payload from `(timestamp, price, volume)` points."""
    return {
        "prices": [
            [to_epoch_millis(timestamp), price] for timestamp, price, _ in points
        ],
        "market_caps": [
            [to_epoch_millis(timestamp), 1000.0] for timestamp, _, _ in points
        ],
        "total_volumes": [
            [to_epoch_millis(timestamp), volume] for timestamp, _, volume in points
        ],
    }


def make_trending_payload(*coins):
    items = [
        {"id": coin, "name": coin, "score": rank} for rank, coin in enumerate(coins)
    ]
    return {"coins": [{"item": item} for item in items]}


def totals(days=0, **fields):
    defaults = {
        "updated_at": int(timestamp_at(days=days).timestamp()),
        "total_market_cap": {"usd": 5.0},
    }
    return {"data": defaults | fields}


def _build_bronze_schema(feed):
    fields = [f for f in feed.bronze_schema() if feed.per_coin or f.name != "coin_id"]
    return StructType(fields)


def bronze(spark, feed, envelopes):
    table = pa.Table.from_pylist(envelopes, to_arrow_schema(_build_bronze_schema(feed)))
    return spark.createDataFrame(table, _build_bronze_schema(feed))


def landing_files(spark, contents):
    """Build a landing files DataFrame from a mapping of paths to raw text or JSON values."""
    texts = {
        path: content if isinstance(content, str) else json.dumps(content, indent=2)
        for path, content in contents.items()
    }
    return create_local_dataframe(
        spark,
        [(path, text, START_TIME) for path, text in texts.items()],
        LANDING_FILES_SCHEMA,
    )


def make_landing_file_content(payload, **fields):
    """Wrap a payload in the ingestion metadata of a landing file."""
    metadata = {
        "ingestion_timestamp": START_TIME.isoformat(),
        "pipeline_run_id": "r",
        "source_endpoint": "e",
    }
    return {**metadata, **fields, "payload": payload}


def write_export(output_dir, envelopes=None, files=(), responses=(), cursors=()):
    """Write every export table to Parquet. Tables with no rows provided are written empty."""
    tables = {
        feed.table: (_build_bronze_schema(feed), (envelopes or {}).get(feed, []))
        for feed in FEEDS
    }
    for name, ddl, rows in [
        ("landing_files", LANDING_FILES_SCHEMA, files),
        ("api_responses", RESPONSES_SCHEMA, responses),
        ("bronze_watermarks", CURSORS_SCHEMA, cursors),
    ]:
        schema = StructType.fromDDL(ddl)
        tables[name] = schema, [dict(zip(schema.names, row)) for row in rows]
    for name, (schema, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseExportGenerator:
    """Generate a random export with nulls, ties, duplicates, extremes and boundary timestamps."""

    COINS = (
        "a",
        "A",
        "a ",
        "",
        "é",
        "\U0001f680",
        "～",
        *(f"coin-{n}" for n in range(9)),
    )
    ODD_NUMBERS = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -1.5,
        0.4,
        2.0**63,
        9e18,
    )

    def __init__(self, seed):
        self.random = random.Random(seed)

    def write(self, output_dir):
        payload_factories = {
            MARKETS: self.market_list,
            CANDLES: self.candles,
            CHARTS: self.chart,
            TRENDING: self.trending,
            GLOBAL: self.totals,
        }
        envelopes = {
            feed: self.envelopes(factory) for feed, factory in payload_factories.items()
        }
        watermarks = [
            (feed.table, timestamp_at(days=20), START_TIME)
            for feed in FEEDS
            if feed != TRENDING
        ]
        return write_export(
            output_dir,
            envelopes,
            self.files(envelopes),
            self.responses(),
            [*watermarks, ("gone", START_TIME, START_TIME)],
        )

    def mostly(self, value, *edge_cases):
        return (
            self.random.choice(edge_cases or (None,))
            if self.random.random() < 0.05
            else value
        )

    def number(self, *typical_values):
        return self.mostly(float(self.random.choice(typical_values)), *self.ODD_NUMBERS)

    def instant(self, days):
        return timestamp_at(
            days, self.random.randrange(4), self.random.choice([0, 0, 0, 1, -1, 0.5])
        )

    def time_text(self, days):
        return self.mostly(
            self.instant(days).isoformat(), None, "", "2025-02-30T00:00:00Z"
        )

    def epoch(self, days):
        timestamp = self.instant(days) - timedelta(
            hours=self.random.randrange(0, 200, 2)
        )
        return self.mostly(to_epoch_millis(timestamp), None, math.nan, 1e300, -1500.0)

    def several(self, item_factory, size_limit):
        items = [
            self.mostly(item_factory())
            for _ in range(self.random.randrange(size_limit))
        ]
        return self.mostly(items, None, [])

    def envelopes(self, payload_factory):
        rows = [
            make_envelope(
                self.mostly(payload_factory(days)),
                load=days + self.random.choice([0, 0, 1, 9]),
                coin=self.mostly(self.random.choice(self.COINS[:4])),
                ingestion_timestamp=self.time_text(days),
                pipeline_run_id=self.mostly(f"run-{days}"),
            )
            for days in self.random.choices(range(40), k=90)
        ]
        reloaded_rows = [
            {
                **row,
                "bronze_loaded_at": timestamp_at(days=60),
                "ingestion_timestamp": self.time_text(20),
            }
            for row in rows[:20]
        ]
        return rows + rows[:5] + reloaded_rows

    def market_list(self, days):
        def generate_quote():
            return make_quote(
                self.mostly(self.random.choice(self.COINS)),
                name=self.mostly(None, " Ünit ", "ünit", "", *map(str, range(40))),
                last_updated=self.time_text(days),
                current_price=self.number(1, 2, 4),
                market_cap=self.number(10, 10, 90, 1000, 2.0**62),
                market_cap_rank=self.mostly(self.random.randrange(9), None, 2**40),
                total_volume=self.number(5, 7.9),
                price_change_percentage_24h=self.mostly(
                    self.number(-3, 0, 1, 2.5), 1e4, 10000.01
                ),
                **{
                    name: self.number(1, 3)
                    for name in ("high_24h", "low_24h", "ath", "total_supply")
                },
                circulating_supply=self.number(2),
                ath_date=self.time_text(0),
            )

        return self.several(generate_quote, 25)

    def candles(self, days):
        def generate_candle():
            row = [
                self.epoch(days),
                self.number(1, 2),
                self.number(3),
                self.number(1, 2),
            ]
            return self.mostly(
                [*row, self.mostly(self.random.uniform(1, 4), 0.0, None)], row, []
            )

        return self.several(generate_candle, 40)

    def chart(self, days):
        epochs = [self.epoch(days) for _ in range(self.random.randrange(50))]

        def generate_points(*typical_values):
            rows = [
                self.mostly([epoch, self.number(*typical_values)], None, [epoch])
                for epoch in epochs
            ]
            return self.mostly(rows, None, rows[1:])

        return {
            "prices": generate_points(1, 2, 4),
            "market_caps": generate_points(9),
            "total_volumes": generate_points(1, 2, 50),
        }

    def trending(self, _days):
        def generate_entry():
            item = {
                "id": self.mostly(self.random.choice(self.COINS)),
                "name": self.mostly("name"),
                "score": self.mostly(
                    self.random.randrange(7), None, -1, 2**31 - 1, 2**63 - 1
                ),
                "data": self.mostly({"price": self.number(1)}),
            }
            return {"item": self.mostly(item)}

        return {"coins": self.several(generate_entry, 9)}

    def totals(self, days):
        return totals(
            updated_at=self.mostly(int(self.instant(days).timestamp()), None, 2**62),
            total_market_cap=self.mostly({"usd": self.number(7, 8)}),
            market_cap_percentage={"btc": self.number(50, 100), "eth": self.number(10)},
            active_cryptocurrencies=self.mostly(9, 0, None, 2**40),
            market_cap_change_percentage_24h_usd=self.number(-1, 0, 2),
        )

    def files(self, envelopes):
        rows = []
        for feed, bronze_rows in envelopes.items():
            for i, row in enumerate(bronze_rows[:12]):
                payload = json.loads(
                    json.dumps(row["payload"]), parse_constant=lambda _: None
                )
                fields = make_landing_file_content(
                    payload,
                    coin_id="a",
                    schema_version=self.random.choice(["1.0", "2"]),
                )
                text = json.dumps(
                    {k: v for k, v in fields.items() if self.mostly(True)}, indent=1
                )
                rows.append((f"{feed.name}/x/{i}.json", text, timestamp_at(days=i % 3)))
        edge_case_names = [
            "_a b/.c%20+d:e=f*[1].json",
            "../up.json",
            "é//x.json",
            "a.JSON",
            "b.json.tmp",
        ]
        malformed_texts = [
            "",
            " \n",
            "[]",
            "{}",
            '{"payload": 1} x',
            '{"payload": [',
            "null",
            "<html>",
        ]
        rows += [
            (f"ohlc/{name}", '{"coin_id": null}', START_TIME)
            for name in edge_case_names
        ]
        rows += [
            (f"ohlc/odd/{n}.json", text, timestamp_at(days=7))
            for n, text in enumerate(malformed_texts)
        ]
        return [
            *rows,
            ("ohlc.json", "{}", timestamp_at(days=8)),
            ("archive/ohlc/a.json", "{}", START_TIME),
        ]

    def responses(self):
        bodies = ["[1, null]", ' {"a": 1.10}\n', "[]", "[1] 2", "[1", "", "7", None]
        endpoints = [*(feed.name for feed in FEEDS), "other"]
        return [
            (
                response_id,
                f"run-{response_id % 3}",
                timestamp_at(seconds=response_id % 3 + 0.25),
                self.random.choice(endpoints),
                self.random.choice(["a", "B-2", "../x", "a\n", "", None]),
                self.random.choice([200, 200, 200, 429, None]),
                self.random.choice(bodies),
                self.random.randint(1, 3),
            )
            for response_id in range(300)
        ]
