"""Producer audits for the topic: schema usage and key routing."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import aliased_columns


def schema_usage(decoded: DataFrame) -> DataFrame:
    """Count messages with a valid header, and how many are readable, per schema id and send date.

    This shows when a new schema first appears and when an old one can be retired.
    """
    with_schema_id = decoded.filter("schema_id IS NOT NULL")
    return with_schema_id.groupBy(
        "schema_id", *aliased_columns(sent_date=utc_date("sent_at"))
    ).agg(
        *aliased_columns(
            message_count="count(*)",
            readable_messages="count_if(reject_reason IS NULL)",
            first_sent="min(sent_at)",
            last_sent="max(sent_at)",
        )
    )


def audit_key_routing(decoded: DataFrame) -> DataFrame:
    """Count each symbol's accepted messages that have a wrong key or are outside its main partition.

    Ordering is only guaranteed within a partition, so these may be consumed out of order.
    """
    accepted = decoded.filter("reject_reason IS NULL")
    per_partition = accepted.groupBy("symbol", "partition").agg(
        *aliased_columns(
            messages="count(*)", wrong_keys="count_if(NOT key <=> binary(symbol))"
        )
    )
    return per_partition.groupBy("symbol").agg(
        *aliased_columns(
            message_count="sum(messages)",
            wrong_keys="sum(wrong_keys)",
            partition_count="count(*)",
            main_partition="min(struct(-messages, partition)).partition",
            stray_messages="sum(messages) - max(messages)",
        )
    )
