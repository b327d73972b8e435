"""Stored weather responses as a stream: the latest usable observation per
city, kept in the stream's state store and logged per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sideline.operators.requests import latest_city_weather
from sideline.sources.payloads import parse_weather_payloads
from sideline.sources.tables import WEATHER_PAYLOADS

FIELDS = ["payload_id", "observed_at", "temp_f", "wind_mph", "humidity", "condition"]


def read_payload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 5) -> DataFrame:
    return (
        spark.readStream.schema(WEATHER_PAYLOADS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def start_latest_city_weather(
    payload_stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger_once: bool = False
) -> StreamingQuery:
    """Per city, the usable response with the latest observed_at (ties to the
    highest payload_id). The running maximum is streaming aggregation state;
    each batch logs the cities it updated."""
    parsed = parse_weather_payloads(payload_stream).filter(F.col("error").isNull())
    latest = parsed.groupBy("city").agg(
        F.max(F.struct("observed_at", "payload_id", *[F.col(c).alias(f"v_{c}") for c in FIELDS])).alias("o")
    )

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.select("city", *[F.col(f"o.v_{c}").alias(c) for c in FIELDS]).write.mode("overwrite").parquet(
            f"{table_dir}/updates/batch_id={batch_id}"
        )

    writer = (
        latest.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", checkpoint_dir)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_city_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """The final per-city observation: the latest among all logged updates."""
    updates = spark.read.parquet(f"{table_dir}/updates").withColumn("error", F.lit(None).cast("string"))
    return latest_city_weather(updates).select("city", *FIELDS)
