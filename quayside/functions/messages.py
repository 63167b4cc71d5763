"""Build and parse the service's JSON messages: S3 event notifications and job envelopes.

An envelope is a JSON object whose ``env`` and ``input`` fields are JSON-encoded strings.
Malformed messages parse to null instead of raising an error.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire formats.
NOTIFICATION_SOURCE = "aws.s3"
PUT_EVENTS = ("PutObject",)
DATABASE_FIELD = "GLUE_DATABASE_NAME"
BUCKET_FIELD = "S3_BUCKET"
ENTRY_FIELDS = {
    "name": "string",
    "s3_prefix": "string",
    "snapshot": "string",
    "load_id": "bigint",
    "load_s3_key": "string",
    "load_size": "bigint",
    "load_is_cdc": "boolean",
}
_NOTIFICATION_SCHEMA = "source string, detail struct<eventName string, requestParameters struct<key variant>>"


@dataclass(frozen=True)
class JobEnv:
    """The catalog database and bucket used by an ingest job."""

    database: str
    bucket: str

    def to_json(self) -> str:
        return json.dumps({DATABASE_FIELD: self.database, BUCKET_FIELD: self.bucket})

    @classmethod
    def from_json(cls, text: str) -> JobEnv:
        fields = json.loads(text)
        return cls(fields[DATABASE_FIELD], fields[BUCKET_FIELD])


def _parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a string containing exactly one JSON object, rejecting trailing content.

    Spark's parser stops after the first value, so wrap the text in an array and append its hash as
    a sentinel. The text was a single value only if the sentinel is the second and last element.
    """
    sentinel = F.xxhash64(text)
    array_json = F.concat(F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]"))
    schema = f"array<struct<{fields_ddl}, _seal bigint>>"
    parsed = F.from_json(array_json, schema, {"allowSingleQuotes": "false"})
    validated = F.filter(
        F.array(parsed),
        lambda arr: (F.size(arr) == 2) & (F.get(arr, 1)["_seal"] == sentinel),
    )
    return F.get(F.get(validated, 0), 0)


def parse_notification(body: Column) -> Column:
    """Parse a notification body into a struct for ``event_key`` and ``is_write_event``."""
    return _parse_json_object(body, _NOTIFICATION_SCHEMA)


def build_put_notification(key: str) -> str:
    """Build the JSON body of a PutObject notification for ``key``."""
    detail = {"eventName": PUT_EVENTS[0], "requestParameters": {"key": key}}
    return json.dumps({"source": NOTIFICATION_SOURCE, "detail": detail})


def event_key(notification: Column) -> Column:
    """Return a parsed notification's object key, or null if it is not a JSON string."""
    key = notification["detail"]["requestParameters"]["key"]
    return F.when(F.schema_of_variant(key) == "STRING", key.cast("string"))


def is_write_event(
    notification: Column, event_names: tuple[str, ...] = PUT_EVENTS
) -> Column:
    """Check whether a parsed notification comes from S3 and matches one of ``event_names``."""
    return (notification["source"] == NOTIFICATION_SOURCE) & notification["detail"][
        "eventName"
    ].isin(*event_names)


def encode_envelope(env: JobEnv, entries: Column) -> Column:
    """Serialize the job environment and an array of entry structs as a JSON envelope."""
    job_input = F.to_json(
        F.struct(entries.alias("tables")), {"ignoreNullFields": "false"}
    )
    return F.to_json(
        F.struct(F.lit(env.to_json()).alias("env"), job_input.alias("input"))
    )


def parse_envelope(envelope: Column) -> Column:
    """Parse an envelope into a struct with the JSON string fields ``env`` and ``input``."""
    return _parse_json_object(envelope, "env string, input string")


def parse_env(env: Column) -> Column:
    return _parse_json_object(env, f"{DATABASE_FIELD} string, {BUCKET_FIELD} string")


def parse_entries(job_input: Column) -> Column:
    """Parse an envelope's ``input`` into an array of entry structs."""
    fields_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_FIELDS.items()
    )
    return _parse_json_object(job_input, f"tables array<struct<{fields_ddl}>>")[
        "tables"
    ]
