"""Match record ids from list pages to their fetched detail documents."""

from pyspark.sql import DataFrame

from tillhouse.functions import json
from tillhouse.functions.casting import convert
from tillhouse.operators.keys import (
    first_per_key,
    join_texts,
    bloom_prefilter,
    aggregate_by_key,
)
from tillhouse.operators.records import project_once, extract_listed_ids
from tillhouse.schema import Table

# Identifies a document request within an entity.
REQUEST_KEY = ["outlet_name", "run_at", "record_id"]

# A document is valid if its body is valid JSON with a ``data`` object, regardless of HTTP status.
HAS_DATA_OBJECT = json.has_object("body", "data")

MISSING_DOCUMENTS = Table(
    "missing_documents",
    "entity string, outlet_name string, run_at timestamp_ntz, record_id bigint",
    bookkeeping="run string",
    partition="run",
)


def listed_record_ids(pages: DataFrame) -> DataFrame:
    """Explode listed ids into ``record_id`` rows, keeping only 64-bit integers, quoted or not."""
    raw_ids = pages.selectExpr(
        "* EXCEPT (body)", f"explode({extract_listed_ids('body')}) AS id"
    )
    parsed_ids = raw_ids.selectExpr(
        "* EXCEPT (id)", f"{convert('id', 'bigint')} AS record_id"
    )
    return parsed_ids.where("record_id IS NOT NULL")


def prefilter_by_snapshots(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Bloom-filter documents by snapshot before parsing or shuffling; may keep false positives."""
    return bloom_prefilter(
        documents, snapshots.select("outlet_name", "entity", "run_at")
    )


def get_latest_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner-join one entity's distinct ``requests`` to the latest valid response for each."""
    responses = documents.selectExpr(
        *REQUEST_KEY, "response_id", "body", project_once(usable=HAS_DATA_OBJECT)
    )
    latest_responses = first_per_key(
        responses.where("usable").drop("usable"), REQUEST_KEY, "response_id DESC"
    )
    return join_texts(latest_responses, requests, REQUEST_KEY)


def get_document_statuses(documents: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return the document status for each listed id: ``found``, ``failed`` or ``missing``.

    ``attempts`` is the response count; ``response_id`` and ``field_count`` describe the latest
    valid response.
    """
    join_key = ["outlet_name", "entity", "run_at", "record_id"]
    fields = f"map_keys({json.parse('body', 'struct<data: map<string, string>>')}.data)"
    responses = documents.selectExpr(
        *join_key, "response_id", f"array_size({fields}) AS field_count"
    )
    valid_response_id = "IF(field_count IS NOT NULL, response_id, NULL)"
    response_stats = aggregate_by_key(
        responses.distinct(),
        join_key,
        attempts="count(*)",
        response_id=f"max({valid_response_id})",
        field_count=f"max_by(field_count, {valid_response_id})",
    )
    return (
        listed_ids.select(*join_key)
        .distinct()
        .join(response_stats, join_key, "left")
        .selectExpr(
            *join_key,
            "coalesce(attempts, 0) AS attempts",
            "response_id",
            "field_count",
            """CASE WHEN response_id IS NOT NULL THEN 'found' WHEN attempts > 0 THEN 'failed'
                ELSE 'missing' END AS state""",
        )
    )
