"""Enrichment as a stream: decode raw-topic records by their schema id, add lineage
metadata, publish the enriched events and quarantine what cannot be decoded.

The schema registry (schema_versions) is read once when the query starts, as
a registry client would; records naming an id registered later go to the
quarantine with reason unknown_schema_id until the query is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlane.operators.decode import enrich, enriched_payload
from eventlane.sources.topics import ENRICHED_TOPIC, TopicLog


def publish_enriched(raw_stream: DataFrame, schema_versions: DataFrame, out: TopicLog, quarantine_path: str,
                     checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two queries that publish the enriched records and write the quarantine.

    Each keeps its own progress under `checkpoint` and resumes there.  Files are written exactly
    once; Kafka gets every record at least once.  An offline topic folder also holds the enriched
    columns beside the published value.
    """
    res = enrich(raw_stream, schema_versions)
    if out.format == "kafka":
        payload = enriched_payload(res["enriched"]).select("key", "value", F.lit(ENRICHED_TOPIC).alias("topic"))
        publish = payload.writeStream.format("kafka").options(**out.options)
    else:
        payload = enriched_payload(res["enriched"], keep=True)
        publish = payload.writeStream.format("parquet").option("path", out.path)
    reject = res["quarantine"].writeStream.format("parquet").option("path", quarantine_path)
    queries = []
    for name, w in (("published", publish), ("quarantine", reject)):
        w = w.option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append((w.trigger(availableNow=True) if available_now else w).start())
    return queries
