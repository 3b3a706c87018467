"""JSON Lines archive of raw responses, used to reload data without calling the API."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import json
from tillhouse.functions.sql import is_in
from tillhouse.operators.keys import anti_join
from tillhouse.sources.documents import HAS_DATA_OBJECT
from tillhouse.sources.landing import (
    LIST_PAGES,
    Landing,
    with_business_date,
    deduplicate_responses,
)
from tillhouse.storage.files import HadoopDirectory

_PARTITION_COLUMNS = ["source", "entity", "business_date"]
_RESPONSE_KEY = ["source", "response_id"]
_SCHEMA = f"{LIST_PAGES.schema}, record_id bigint, source string, business_date date"
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Archive:
    """Responses stored under ``path`` as JSON Lines, partitioned by source, entity and date.

    New files are gzipped because bodies are mostly repeated keys. Uncompressed files are also read.
    """

    spark: SparkSession
    path: str

    def add(self, landing: Landing) -> None:
        """Deduplicate and append responses that are not already archived."""
        responses = with_business_date(landing.responses())
        if HadoopDirectory(self.spark, self.path).names():
            business_dates = [
                day for (day,) in responses.select("business_date").distinct().collect()
            ]
            archived = self.responses().where(is_in("business_date", business_dates))
            responses = anti_join(responses, archived.select(*_RESPONSE_KEY))
        new_responses = deduplicate_responses(responses).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        writer = new_responses.write.options(**_FORMAT_OPTIONS, compression="gzip")
        writer.partitionBy(*_PARTITION_COLUMNS).mode("append").json(self.path)

    def responses(self) -> DataFrame:
        """Read all archived responses, failing on corrupt records instead of skipping them."""
        reader = self.spark.read.schema(_SCHEMA).options(
            **_FORMAT_OPTIONS, mode="FAILFAST"
        )
        # Partition paths do not distinguish empty strings from null, and entity is never null.
        return reader.json(self.path).selectExpr(
            "* EXCEPT (entity)", "IF(entity IS NULL, '', entity) AS entity"
        )

    def landing(self) -> Landing:
        return Landing.from_responses(self.responses())


def describe_responses(responses: DataFrame) -> DataFrame:
    """Return each response's body length and state: absent, malformed, data or no_data."""
    has_data_array = f"{json.count_objects_in_array('body', 'data')} IS NOT NULL"
    state = f"""CASE
        WHEN body IS NULL THEN 'absent'
        WHEN IF(source = 'list', {has_data_array}, {HAS_DATA_OBJECT}) THEN 'data'
        WHEN {json.parse_variant("body")} IS NULL THEN 'malformed'
        ELSE 'no_data'
    END"""
    return responses.selectExpr(
        *_RESPONSE_KEY,
        "outlet_name",
        "entity",
        "business_date",
        "run_at",
        "http_status",
        "CAST(char_length(body) AS bigint) AS body_length",
        f"{state} AS state",
    )
