"""Flag suspicious claims continuously as claim records arrive.

One Structured Streaming query, all in the JVM.  A streaming aggregation keyed by claim_id keeps each
claim's earliest record and the timestamps of the first and the latest micro-batch that carried it;
claims whose first micro-batch is the current one are the newly inserted claims.  For each
micro-batch they are

1. stored once, as a folder of their own (``epoch=<n>``) of the inserted claims, and
2. joined to the claims that earlier micro-batches inserted on the same sales.  Together with their
   order of arrival, unknown arrival times first, this tells how many claims each sale had before
   them, wherever the borders between micro-batches fall.  The flags go to the fraud log as one batch.

A micro-batch that is replayed finds its folder, looks at earlier folders only, and replaces its batch
of the log, so nothing is added twice.  No state expires: a late claim still counts.  Per micro-batch
the sale ids of all earlier claims are read once, so the trigger interval should grow with the table.
For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.monitoring import append_flag_log, judge, read_flag_log, sale_dates
from shoplens.sources.store import path_exists, publish_once
from shoplens.sources.tables import WARRANTY_COLUMNS

FLAG_SCHEMA = "claim_id string, reason string"


def flag_inserted(
    new: DataFrame, earlier: DataFrame, sales: DataFrame, max_days: int = 365, max_claims: int = 3
) -> DataFrame:
    """Flags of newly inserted claims, given the claims inserted before them.

    Only the first ``max_claims`` new claims of a sale are ranked, which Spark limits per task before
    the shuffle; all others are over the limit in any case.
    """
    asked = new.where(F.col("sale_id").isNotNull())
    ids = asked.select("sale_id").distinct()
    dated = asked.join(sale_dates(sales.join(ids, "sale_id", "left_semi")), "sale_id")
    before = earlier.join(ids, "sale_id", "left_semi").groupBy("sale_id").agg(F.count(F.lit(1)).alias("n_before"))
    arrival = Window.partitionBy("sale_id").orderBy("received_at", "claim_id")
    early = (
        asked.withColumn("pos", F.row_number().over(arrival))
        .where(F.col("pos") <= max_claims)
        .join(before, "sale_id", "left")
        .where(F.col("pos") + F.coalesce(F.col("n_before"), F.lit(0)) <= max_claims)
        .select("claim_id", F.lit(True).alias("early"))
    )
    return judge(dated.join(early, "claim_id", "left"), max_days, F.col("early").isNull())


def start_claim_flags(
    claims_stream: DataFrame,
    sales: DataFrame,
    folder: str,
    trigger: dict,
    max_days: int = 365,
    max_claims: int = 3,
) -> StreamingQuery:
    """Start the query; ``folder`` gets the inserted claims, the fraud log and the checkpoint."""
    inserted = f"{folder}/inserted"
    firsts = (
        claims_stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy("claim_id")
        .agg(
            F.min(F.struct("received_at", "claim_date", "sale_id", "repair_status")).alias("first"),
            F.min("_batch_time").alias("first_batch"),
            F.max("_batch_time").alias("last_batch"),
        )
    )

    def flag(batch: DataFrame, epoch: int) -> None:
        # Update mode returns every claim touched in this micro-batch; the new
        # ones are those first seen now.  Micro-batch times rise strictly.
        new = batch.where(F.col("first_batch") == F.col("last_batch")).select("claim_id", "first.*")
        publish_once(new.select(*WARRANTY_COLUMNS), inserted, f"epoch={epoch}")
        stored = batch.sparkSession.read.parquet(inserted)
        flags = flag_inserted(
            stored.where(F.col("epoch") == epoch), stored.where(F.col("epoch") < epoch), sales, max_days, max_claims
        )
        append_flag_log(flags, f"{folder}/fraud_log", epoch)

    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(flag)
        .option("checkpointLocation", f"{folder}/checkpoints/claims")
        .trigger(**trigger)
        .start()
    )


def flag_claims_stream(
    spark: SparkSession,
    claims_stream: DataFrame,
    sales: DataFrame,
    folder: str,
    max_days: int = 365,
    max_claims: int = 3,
) -> DataFrame:
    """Consume every available claim record, flag it as it is inserted, and return the flags.

    Running again on the same ``folder`` resumes where the last run stopped,
    adding no duplicate and losing no flag.
    """
    folder = folder.rstrip("/")
    start_claim_flags(claims_stream, sales, folder, {"availableNow": True}, max_days, max_claims).awaitTermination()
    return flag_log_claims(spark, f"{folder}/fraud_log")


def flag_log_claims(spark: SparkSession, log_path: str) -> DataFrame:
    """claim_id and reason of every flag in the fraud log (empty before the first flag)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], FLAG_SCHEMA)
    return read_flag_log(spark, log_path).select("claim_id", "reason")
