"""Change data capture (CDC) for the hourly mart, so replicas can be updated without a full reload."""

from pyspark.sql import DataFrame

from tickloom.sources.tables import AppendTable, VersionedTable

BAR_KEY = ["symbol", "hour"]


def diff_bars(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the row-level changes from ``old_df`` to ``new_df``, ignoring ``calculated_at``.

    ``change_type`` is insert, delete, or an update_before/update_after pair.
    """
    measures = [
        name for name in new_df.columns if name not in (*BAR_KEY, "calculated_at")
    ]
    measures_struct = f"struct({', '.join(measures)})"
    joined_df = old_df.selectExpr(*BAR_KEY, f"{measures_struct} AS old").join(
        new_df.selectExpr(*BAR_KEY, f"{measures_struct} AS new"), BAR_KEY, "full"
    )
    unpivot_expr = (
        "stack(2, if(new IS NULL, 'delete', 'update_before'), old,"
        " if(old IS NULL, 'insert', 'update_after'), new) AS (change_type, bar)"
    )
    changes_df = joined_df.filter("NOT old <=> new").selectExpr(*BAR_KEY, unpivot_expr)
    return changes_df.filter("bar IS NOT NULL").select(*BAR_KEY, "change_type", "bar.*")


class ChangeFeed:
    """A change log table with one batch per captured mart version.

    The mart must retain the last captured version until the next capture.
    """

    def __init__(self, mart: VersionedTable, path: str):
        self.mart = mart
        self.table = AppendTable(
            mart.spark, path, diff_bars(mart.read(), mart.read()).schema
        )

    def start_copy(self, path: str) -> VersionedTable:
        """Create a replica from the mart's current snapshot. Use :meth:`update_copy` to sync it."""
        self.capture()
        replica = VersionedTable(self.mart.spark, path, split_by="hour")
        _, high_water_marks = self.table.labels_after({})
        replica.replace(self.mart.read().drop("calculated_at"), notes=high_water_marks)
        return replica

    def capture(self) -> None:
        """Append the changes since the last capture. The first call only records the baseline version.

        Only rewritten date partitions are compared. Capturing the same version again is a no-op.
        """
        version, (_, high_water_marks) = self.mart.version(), self.table.labels_after(
            {}
        )
        old_df, new_df = self.mart.rewritten_since(
            high_water_marks.get("version", version)
        )
        self.table.append(diff_bars(old_df, new_df), f"version-{version:010d}")

    def update_copy(self, replica: VersionedTable) -> None:
        """Apply pending change batches to ``replica`` in order, without reading the mart."""

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            upserts_df = changes_df.filter(
                "change_type IN ('insert', 'update_after')"
            ).drop("change_type")
            return existing_df.join(changes_df, BAR_KEY, "left_anti").unionByName(
                upserts_df
            )

        for label in self.table.labels_after(replica.notes())[0]:
            replica.merge(
                self.table.read([label]),
                apply_changes,
                {"version": int(label.partition("-")[2])},
            )
