"""Definitions of the five API feeds called by the collector and the schemas the jobs rely on."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from candlewick.operators.clustering import TableLayout

LOADED_AT = "bronze_loaded_at"
AUDIT_COLUMNS = ("source_file_path", "source_file_name", LOADED_AT)
# A bronze table fails validation if any of these envelope columns is missing.
ENVELOPE_COLUMNS = ("ingestion_timestamp", "pipeline_run_id", "source_endpoint")
ENVELOPE_FIELDS = """
    ingestion_timestamp string, pipeline_run_id string, source_endpoint string,
    top_n_coins_config bigint, schema_version string, coin_id string"""


@dataclass(frozen=True)
class Feed:
    """An API endpoint. `required` lists the bronze columns that its silver load needs."""

    name: str
    per_coin: bool
    required: tuple[str, ...]
    payload_type: str

    @property
    def table(self) -> str:
        """The name of the feed's bronze table."""
        return f"{self.name}_raw"

    @property
    def layout(self) -> TableLayout:
        """The bronze table's file layout. Each row holds a whole source file, so row limits are low."""
        cluster_col = "coin_id" if self.per_coin else "pipeline_run_id"
        return TableLayout(
            cluster_col, LOADED_AT, file_rows=25_000, smallest_file_rows=1_000
        )

    def declared_schema(self) -> StructType:
        """Return the envelope fields with fixed types. Files may contain additional fields."""
        return StructType.fromDDL(f"{ENVELOPE_FIELDS}, payload {self.payload_type}")

    def bronze_schema(self) -> StructType:
        """Return the schema guaranteed to readers: the audit columns plus the declared fields."""
        audit_ddl = (
            f"source_file_path string, source_file_name string, {LOADED_AT} timestamp"
        )
        return StructType(
            StructType.fromDDL(audit_ddl).fields + self.declared_schema().fields
        )


MARKETS = Feed(
    name="coins_markets",
    per_coin=False,
    required=("payload", "pipeline_run_id", "ingestion_timestamp"),
    payload_type="""array<struct<
        id: string, symbol: string, name: string, last_updated: string,
        current_price: double, market_cap: double, market_cap_rank: bigint,
        total_volume: double, high_24h: double, low_24h: double, price_change_24h: double,
        price_change_percentage_24h: double, circulating_supply: double, total_supply: double,
        ath: double, ath_date: string>>""",
)
CANDLES = Feed(
    name="ohlc",
    per_coin=True,
    required=("payload", "pipeline_run_id", "coin_id"),
    payload_type="array<array<double>>",
)
CHARTS = Feed(
    name="market_chart",
    per_coin=True,
    required=("payload", "pipeline_run_id", "coin_id"),
    payload_type="""struct<
        prices: array<array<double>>, market_caps: array<array<double>>,
        total_volumes: array<array<double>>>""",
)
TRENDING = Feed(
    name="trending",
    per_coin=False,
    required=("payload", "pipeline_run_id", "ingestion_timestamp"),
    payload_type="""struct<coins: array<struct<item: struct<
        id: string, name: string, symbol: string, score: bigint, market_cap_rank: bigint,
        data: struct<price: double, price_change_percentage_24h: struct<usd: double, eur: double>>
        >>>>""",
)
GLOBAL = Feed(
    name="global",
    per_coin=False,
    required=("payload", "pipeline_run_id"),
    payload_type="""struct<data: struct<
        updated_at: bigint, active_cryptocurrencies: bigint,
        total_market_cap: struct<usd: double, eur: double, jpy: double>,
        total_volume: struct<usd: double, eur: double, jpy: double>,
        market_cap_percentage: struct<btc: double, eth: double>,
        market_cap_change_percentage_24h_usd: double>>""",
)

FEEDS = (MARKETS, CANDLES, CHARTS, TRENDING, GLOBAL)
FEED_NAMES = [feed.name for feed in FEEDS]
PER_COIN_FEED_NAMES = [feed.name for feed in FEEDS if feed.per_coin]
