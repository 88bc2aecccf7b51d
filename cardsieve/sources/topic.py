"""Read the POS message topic as a stream of ``schemas.RECORD``, from Kafka or from a directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas

# Range reserved for the partition number when it is packed with an offset into a single sequence number.
_MAX_PARTITIONS = 1 << 16


def read_kafka(
    spark: SparkSession, brokers: str, topic: str, max_per_batch: int | None = None
) -> DataFrame:
    """Subscribe to a topic from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_per_batch)
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert to ``schemas.RECORD``. Kafka orders records only within a partition, so producers must key by card."""
    return kafka_df.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` AS seq",
        "`partition` AS topic_partition",
        "`timestamp` AS arrival_ts",
        "string(value) AS payload",
    )


def read_folder(
    spark: SparkSession, folder: str, max_per_batch: int | None = None
) -> DataFrame:
    """Stream records from a directory of Parquet files. Files that arrive later must have higher ``seq`` values."""
    options = {"recursiveFileLookup": "true"}
    if max_per_batch:
        options["maxFilesPerTrigger"] = str(max_per_batch)
    return spark.readStream.schema(schemas.RECORD).options(**options).parquet(folder)
