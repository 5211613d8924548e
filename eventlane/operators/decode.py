"""Decoding topic records: flat analytics rows, nested events, schema versions.

Raw-topic values passed only a presence check, so every field is read with the
events' typing rules: string fields take JSON strings unchanged, long fields
take JSON integers within 64 bits, anything else is null.  Parsing happens once
per record (one VARIANT) and every field is a cheap lookup into it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.functions.json import compute_once, is_object, is_object_at, long_at, string_at, with_parsed_json
from eventlane.functions.time import parse_event_time
from eventlane.sources.topics import RAW_TOPIC, as_text, header_int

# Fields of the current event value schema: (name, type) under `event`.
EVENT_FIELDS = (
    ("user_agent", "string"),
    ("ip", "string"),
    ("customer_id", "long"),
    ("timestamp", "string"),
    ("page", "string"),
    ("query", "string"),
    ("product", "long"),
    ("referrer", "string"),
    ("position", "long"),
)
TOP_FIELDS = (("type", "string"), ("package_id", "string"))

EVENT_STRUCT_DDL = ",".join(f"{n}:{'string' if t == 'string' else 'bigint'}" for n, t in EVENT_FIELDS)

VALUE_SUBJECT = RAW_TOPIC + "-value"


def _typed(p, path: str, kind: str) -> Column:
    return string_at(p, path) if kind == "string" else long_at(p, path)


def with_parsed_value(records: DataFrame) -> DataFrame:
    """Add `_v` (value as VARIANT, null unless a JSON value), `_is_object` and `_k` (parsed key)."""
    r = with_parsed_json(records, as_text("value"), "_v")
    r = with_parsed_json(r, as_text("key"), "_k")
    return r.withColumn("_is_object", is_object("_v"))


def key_event_id(parsed_key="_k") -> Column:
    """The key's integer id when the (parsed) key is a JSON object with an integer id, else null."""
    k = F.col(parsed_key) if isinstance(parsed_key, str) else parsed_key
    return F.when(is_object(k), long_at(k, "id"))


def event_columns(value: str, event: str) -> list[Column]:
    """The typed fields of a parsed value and of its `event` object, `timestamp` as timestamp_text."""
    return [_typed(value, n, t).alias(n) for n, t in TOP_FIELDS] + [
        _typed(event, n, t).alias("timestamp_text" if n == "timestamp" else n) for n, t in EVENT_FIELDS]


def flatten_events(records: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """One flat, typed row per raw-topic record whose value is a JSON object.

    Columns: topic, partition, offset, broker_time, event_id, type, package_id,
    the event fields (timestamp as timestamp_text), event_time and event_date.
    Repeated deliveries stay; late events stay; an unreadable time gives nulls.
    """
    src = records.where(F.col("topic") == topic) if topic else records
    r = with_parsed_value(src).where("_is_object")
    ev = F.try_variant_get(F.col("_v"), "$['event']", "variant")
    r = compute_once(r, "_ev", F.when(is_object(ev), ev))
    cols = [
        "topic", "partition", "offset",
        F.col("timestamp").alias("broker_time"),
        key_event_id().alias("event_id"),
    ]
    flat = r.select(*cols, *event_columns("_v", "_ev"))
    flat = flat.withColumn("event_time", parse_event_time("timestamp_text"))
    return flat.withColumn("event_date", F.to_date("event_time"))


def decode_events(records: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Every raw-topic record decoded into nested columns, with the broker time as kafka_timestamp."""
    src = records.where(F.col("topic") == topic) if topic else records
    r = with_parsed_value(src)
    ev_ok = F.col("_is_object") & is_object_at("_v", "event")
    event = F.when(ev_ok, F.struct(*[_typed("_v", "event." + n, t).alias(n) for n, t in EVENT_FIELDS]))
    return r.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        key_event_id().alias("event_id"),
        *[F.when(F.col("_is_object"), _typed("_v", n, t)).alias(n) for n, t in TOP_FIELDS],
        event.alias("event"),
    )


def normalize_field_names(objects: DataFrame) -> DataFrame:
    """Opt-in repair of the hyphenated spellings `user-agent` and `customer-id`.

    `objects` holds source, line_no and `parsed` (object lines).  Only lines
    whose `event` is an object give a row.
    """
    ev_ok = is_object_at("parsed", "event")
    r = objects.where(ev_ok)
    return r.select(
        "source",
        "line_no",
        F.coalesce(string_at("parsed", "event.user_agent"), string_at("parsed", "event.user-agent")).alias("user_agent"),
        F.coalesce(long_at("parsed", "event.customer_id"), long_at("parsed", "event.customer-id")).alias("customer_id"),
    )


# ---- schema registry -------------------------------------------------------------


def _avro_kind(avro_type) -> str | None:
    """'string' or 'long' for an Avro field type (a union with null included)."""
    if isinstance(avro_type, list):
        kinds = [t for t in avro_type if t != "null"]
        return _avro_kind(kinds[0]) if len(kinds) == 1 else None
    if isinstance(avro_type, dict):
        return "record" if avro_type.get("type") == "record" else _avro_kind(avro_type.get("type"))
    if avro_type in ("string", "long", "int"):
        return "long" if avro_type in ("long", "int") else "string"
    return None


def value_schema_fields(schema_text: str) -> dict[str, str]:
    """Field path -> 'string' | 'long' of an Avro value schema (event fields as event.<name>)."""
    doc = json.loads(schema_text)
    out: dict[str, str] = {}
    for f in doc.get("fields", []):
        t = f.get("type")
        kind = _avro_kind(t)
        if kind == "record":
            rec = t if isinstance(t, dict) else next(x for x in t if isinstance(x, dict))
            for g in rec.get("fields", []):
                k = _avro_kind(g.get("type"))
                if k in ("string", "long"):
                    out[f"{f['name']}.{g['name']}"] = k
        elif kind in ("string", "long"):
            out[f["name"]] = kind
    return out


def load_registry(schema_versions: DataFrame, subject: str = VALUE_SUBJECT) -> dict[int, dict]:
    """The registered value schemas of a subject: {schema_id: {version, fields}}.

    A schema registry holds a handful of versions per subject; reading them to
    the driver is what a registry client does, and it fixes the decode plan.
    """
    rows = (schema_versions.where(F.col("subject") == subject)
            .select("schema_id", "version", "schema_text").collect())
    return {int(r.schema_id): {"version": int(r.version), "fields": value_schema_fields(r.schema_text)}
            for r in rows}


def registered_ids(schema_versions: DataFrame) -> DataFrame:
    return schema_versions.select(F.col("schema_id").cast("int").alias("schema_id")).distinct()


def _field_under(schema_id: Column, registry: dict[int, dict], path: str, kind: str) -> Column:
    """The field, typed, only for records whose schema declares it."""
    ids = [i for i, s in registry.items() if path in s["fields"]]
    if not ids:
        return F.lit(None).cast("string" if kind == "string" else "bigint")
    return F.when(schema_id.isin(ids), _typed("_v", path, kind))


def decode_by_schema_id(records: DataFrame, schema_versions: DataFrame, schema_id: int) -> DataFrame:
    """Raw-topic records written under one schema id, decoded with that schema's fields only."""
    registry = load_registry(schema_versions)
    if schema_id not in registry:
        raise ValueError(f"schema id {schema_id} is not a registered value schema")
    fields = registry[schema_id]["fields"]
    src = records.where(F.col("topic") == RAW_TOPIC).withColumn("_sid", header_int("schema_id"))
    r = with_parsed_value(src.where(F.col("_sid") == schema_id)).where("_is_object")
    ev_ok = is_object_at("_v", "event")
    cols = ["topic", "partition", "offset"]
    for n, t in TOP_FIELDS:
        if n in fields:
            cols.append(_typed("_v", n, t).alias(n))
    for n, t in EVENT_FIELDS:
        if "event." + n in fields:
            cols.append(F.when(ev_ok, _typed("_v", "event." + n, fields["event." + n])).alias(n))
    return r.select(*cols)


def evolve_events(records: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Records of every registered value-schema version, read under the newest one.

    A field the record's own schema lacks is null, even if the value holds it.
    """
    registry = load_registry(schema_versions)
    if not registry:
        raise ValueError("no registered value schema")
    src = records.where(F.col("topic") == RAW_TOPIC).withColumn("_sid", header_int("schema_id"))
    r = with_parsed_value(src.where(F.col("_sid").isin(list(registry)))).where("_is_object")
    versions = F.create_map(*[x for i, s in registry.items() for x in (F.lit(i), F.lit(s["version"]))])
    sid = F.col("_sid")
    ev_ok = is_object_at("_v", "event")
    cols = ["topic", "partition", "offset", versions[sid].cast("int").alias("schema_version")]
    cols += [_field_under(sid, registry, n, t).alias(n) for n, t in TOP_FIELDS]
    cols += [F.when(ev_ok, _field_under(sid, registry, "event." + n, t)).alias(n) for n, t in EVENT_FIELDS]
    return r.select(*cols)


def enrich(records: DataFrame, schema_versions: DataFrame, clock: Column | None = None) -> dict[str, DataFrame]:
    """Decode raw-topic records by the schema their header names and add lineage metadata.

    Returns {"enriched": rows, "quarantine": rejected records with a reason}.
    correlation_id is the package id; schema_id the header's id; ingested_at
    the processing time (`clock`, default current_timestamp()).
    """
    registry = load_registry(schema_versions)
    clock = F.current_timestamp() if clock is None else clock
    src = records.where(F.col("topic") == RAW_TOPIC).withColumn("_sid", header_int("schema_id"))
    r = with_parsed_value(src)
    known = F.col("_sid").isin(list(registry)) if registry else F.lit(False)
    reason = (
        F.when(F.col("_sid").isNull(), "missing_schema_id")
        .when(~known, "unknown_schema_id")
        .when(~F.col("_is_object"), "not_an_object")
    )
    r = r.withColumn("_reason", reason)
    ok = r.where(F.col("_reason").isNull())
    sid = F.col("_sid")
    ev_ok = is_object_at("_v", "event")
    cols = [
        "topic", "partition", "offset",
        key_event_id().alias("event_id"),
        F.col("timestamp").alias("kafka_timestamp"),
    ]
    cols += [_field_under(sid, registry, n, t).alias(n) for n, t in TOP_FIELDS]
    cols += [F.when(ev_ok, _field_under(sid, registry, "event." + n, t)).alias("ev_" + n) for n, t in EVENT_FIELDS]
    enriched = ok.select(*cols, sid.alias("schema_id"), clock.alias("ingested_at"))
    enriched = enriched.withColumn("correlation_id", F.col("package_id"))
    order = ["topic", "partition", "offset", "event_id", "kafka_timestamp", "type", "package_id"]
    order += ["ev_" + n for n, _ in EVENT_FIELDS] + ["correlation_id", "schema_id", "ingested_at"]
    quarantine = r.where(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", F.col("_sid").alias("schema_id"), F.col("_reason").alias("reason")
    )
    return {"enriched": enriched.select(*order), "quarantine": quarantine}


def enriched_payload(enriched: DataFrame, keep: bool = False) -> DataFrame:
    """Enriched rows as topic records: the event as JSON with a nested `metadata` struct.

    With `keep`, the enriched columns follow.
    """
    ev = F.struct(*[F.col("ev_" + n).alias(n) for n, _ in EVENT_FIELDS])
    meta = F.struct(F.col("correlation_id"), F.col("schema_id"), F.col("ingested_at").alias("ingested_timestamp"))
    body = F.struct(F.col("event_id").alias("id"), "type", "package_id", ev.alias("event"),
                    F.col("kafka_timestamp"), meta.alias("metadata"))
    return enriched.select(
        F.when(F.col("event_id").isNotNull(), F.to_json(F.struct(F.col("event_id").alias("id")))).cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        *(enriched.columns if keep else ["partition"]),
    )
