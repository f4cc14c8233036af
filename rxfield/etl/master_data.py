"""Maintain the prescriber master table from a change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rxfield.etl.cleaning import deduplicate_by_id
from rxfield.operators.dedup import keep_last
from rxfield.operators.joins import union_all
from rxfield.operators.ordering import build_state_intervals
from rxfield.schemas import DELIVERIES, HCPS, TIMESTAMP, build_schema
from rxfield.sources.tables import PartitionedTable

# Changes are applied by effective time, with arrival order as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")
# The master table is hash-partitioned by id. Existing tables depend on this bucket count.
_NUM_BUCKETS = 16


class HcpMaster:
    """The persisted ``hcp_master`` table, which holds unmodified CRM values.

    A second table, ``hcp_edits``, stores each prescriber's latest change, including tombstones, so
    a late-arriving older change cannot overwrite a newer one or restore a deleted prescriber.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        schema = build_schema(HCPS.fields, last_changed_at=TIMESTAMP)
        cdc_schema = DELIVERIES["hcp_changes"]
        self._list = PartitionedTable(
            spark, f"{table_dir}/hcp_master", schema, "bucket"
        )
        self._edits = PartitionedTable(
            spark, f"{table_dir}/hcp_edits", cdc_schema, "bucket"
        )

    def load(self, raw_hcps: DataFrame) -> None:
        """Clear the stored changes and rebuild the master table from a full export."""
        self._edits.clear()
        snapshot = deduplicate_by_id(raw_hcps, HCPS).withColumn(
            "last_changed_at", lit(None)
        )
        self._list.replace(_with_bucket(snapshot))

    def reload(self, raw_hcps: DataFrame) -> None:
        """Rebuild the master table if it exists, to keep it in sync with the latest full export."""
        if self.is_loaded():
            self.load(raw_hcps)

    def is_loaded(self) -> bool:
        """Return whether a full export has been loaded."""
        return self._list.is_loaded()

    def merge(self, changes: DataFrame) -> None:
        """Merge any subset of the change log. Merges are idempotent and order-independent."""
        self._edits.recover()
        self._list.recover()
        buckets = self._list.partitions_of(_with_bucket(changes))
        all_changes = self._edits.read(buckets).unionByName(_with_bucket(changes))
        self._edits.overwrite(buckets, keep_last(all_changes, ["hcp_id"], CHANGE_ORDER))
        latest = self._edits.read(buckets).withColumnRenamed(
            "changed_at", "last_changed_at"
        )
        self._list.upsert(latest.filter("NOT is_deleted"), "hcp_id", latest, buckets)

    def read(self) -> DataFrame:
        """Return the current prescribers with the timestamp of their last change."""
        return self._list.read().drop("bucket")


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", pmod(F.hash("hcp_id"), _NUM_BUCKETS))


def territory_history(hcps: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of rep assignments per prescriber, excluding deleted intervals.

    ``valid_from`` is inclusive, and null for the initial state in ``hcps``; ``valid_to`` is
    exclusive, and null for the current interval. Intervals with no assigned rep are included.
    """
    events = union_all(
        [
            hcps.select("hcp_id", "assigned_rep_id", lit(False).alias("is_deleted")),
            keep_last(changes, ["hcp_id", "changed_at"], ["change_id"]),
        ]
    ).selectExpr(
        "hcp_id", "changed_at", "if(is_deleted, NULL, struct(assigned_rep_id)) AS owner"
    )
    return (
        build_state_intervals(events, key="hcp_id", time="changed_at", state="owner")
        .filter("owner IS NOT NULL")
        .select("hcp_id", "valid_from", "valid_to", "owner.assigned_rep_id")
    )
