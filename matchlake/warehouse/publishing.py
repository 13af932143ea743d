"""Publish player facts for downstream consumers, partitioned by month."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.metrics import player_kda
from matchlake.functions.times import epoch_month
from matchlake.operators.integrity import PRIMARY_KEYS
from matchlake.operators.lookups import join_lookups
from matchlake.operators.merge import union_all
from matchlake.schemas import STORED_SCHEMAS, columns, to_ddl
from matchlake.sources.storage import Location
from matchlake.sources.tables import empty_table
from matchlake.warehouse.schema import PLAYER_FACTS
from matchlake.warehouse.versions import VersionLog

PUBLISHED_SCHEMA = STORED_SCHEMAS["player_match_history"] | columns(
    "player_name string, team_name string, hero_name string, kda double, match_month string"
)


def enrich_player_facts(
    player_facts: DataFrame, players: DataFrame, teams: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Add dimension names, KDA and the UTC month (``unknown`` without a start time) to each fact."""
    lookups = {
        "account_id": players.select("account_id", "player_name"),
        "team_id": teams.select("team_id", "team_name"),
        "hero_id": heroes.select("hero_id", "hero_name"),
    }
    month = F.coalesce(epoch_month(F.col("start_time")), F.lit("unknown"))
    enriched = join_lookups(player_facts, PRIMARY_KEYS[PLAYER_FACTS], lookups)
    return enriched.withColumns({"kda": player_kda(), "match_month": month}).select(
        *PUBLISHED_SCHEMA
    )


class MonthlyPublisher:
    """Publishes monthly partitions at paths like ``root/<write_id>/match_month=2024-03``.

    A manifest tracks each month's current directory. Republishing a month writes a new directory
    and updates the manifest, so readers never see a partially overwritten partition and other
    months' files are not touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._versions = VersionLog(spark, root)

    def publish(self, df: DataFrame, months: Sequence[str] | None = None) -> None:
        """Overwrite the given months with their rows from ``df``, or the whole dataset by default."""
        manifest = {}
        if months is not None:
            df = df.filter(F.col("match_month").isin(list(months)))
            current_manifest = self._versions.latest()
            manifest = {
                month: current_manifest[month]
                for month in current_manifest
                if month not in months
            }
        write_id = uuid.uuid4().hex
        path = f"{self._root}/{write_id}"
        # Rebalance to avoid small files and to split skewed months across several files.
        df.hint("rebalance", "match_month").write.partitionBy("match_month").parquet(
            path
        )
        for name in Location(self._spark, path).names():
            if name.startswith("match_month="):
                manifest[name.removeprefix("match_month=")] = write_id
        self._versions.publish(manifest)

    def folders(self) -> dict[str, str]:
        """Return the current Parquet partition directory of each published month."""
        return {
            month: f"{self._root}/{write_id}/match_month={month}"
            for month, write_id in self._versions.latest().items()
        }

    def read(self) -> DataFrame:
        """Read all published rows. Filtering on ``match_month`` enables partition pruning."""
        paths_by_base: dict[str, list[str]] = {}
        for path in self.folders().values():
            paths_by_base.setdefault(path.rpartition("/")[0], []).append(path)
        scans = [
            self._spark.read.schema(to_ddl(PUBLISHED_SCHEMA))
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base.items()
        ]
        return union_all([empty_table(self._spark, PUBLISHED_SCHEMA), *scans])
