"""Streaming request scoring: credit approvals from the saved tree, hiring decisions
from nearest labeled candidates.

Requests are read as a file stream, from one file or a folder of part files.  Repeated
deliveries are dropped by request_id however late or out of order they arrive, so no
request is lost; the ids seen are kept in RocksDB, on disk rather than in memory.  Each micro-batch
is validated, scored and written by `foreachBatch` into a folder named after its batch
id with overwrite, so a batch replayed after a failure replaces its own output: the
sink is exactly-once, rows are never retracted, and the checkpoint lets a stopped job
resume where it left off.  Rejected requests go to a quarantine sink the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.neighbors import NeighborIndex
from orderlens.operators.requests import validate_requests
from orderlens.session import artifact_dir
from orderlens.sources.schemas import TABLE_SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Score requests of `source_dir` as a stream; each score_requests*.parquet may be a file or a folder of parts."""
    return (spark.readStream.schema(TABLE_SCHEMAS["score_requests"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{source_dir}/score_requests*.parquet"))


def _run(stream: DataFrame, endpoint: str, score: Callable[[DataFrame], DataFrame], out_dir: str) -> None:
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    deduped = stream.where(F.col("endpoint") == endpoint).dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        checked.where(~F.col("valid")).select("request_id", "endpoint", "error").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}")
        score(checked.where(F.col("valid"))).write.mode("overwrite").parquet(f"{out_dir}/decisions/batch={batch_id}")
        checked.unpersist()

    q = (deduped.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out_dir}/decisions").drop("batch")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # no batch has produced output yet
        return spark.createDataFrame([], schema)


CREDIT_SCHEMA = "request_id bigint, prediction string, age int, income double, credit_score int, has_default int"
HIRING_SCHEMA = "request_id bigint, school int, year int, hired string"


def stream_credit_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            model_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Approval decision for each distinct valid credit request of the stream, exactly once.

    The tree saved by the approval service is loaded at start (trained and saved first
    when `model_dir` is not given).  Rerunning with the same `out_dir` resumes from the
    checkpoint and adds only requests not seen before.
    """
    from orderlens.plans.models import approval_decisions, train_approval_service
    target = out_dir or artifact_dir(spark, "stream_credit_decisions")
    if model_dir is None:
        model_dir = train_approval_service(spark, data_dir, f"{target}/model")
    model = PipelineModel.load(model_dir)
    src = source_dir or data_dir
    _run(request_stream(spark, src), "credit", lambda valid: approval_decisions(model, valid), target)
    return _read(spark, target, CREDIT_SCHEMA).select("request_id", "prediction", "age", "income",
                                                      "credit_score", "has_default")


def stream_hiring_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source_dir: str | None = None) -> DataFrame:
    """Five-nearest-neighbour hiring decision for each distinct valid hiring request, exactly once.

    The decided candidates are indexed and saved once at start; every batch loads only the parts of
    that index its requests fall into.
    """
    from orderlens.plans.hiring import hiring_decisions, hiring_index
    from orderlens.sources.tables import read_table
    target = out_dir or artifact_dir(spark, "stream_hiring_decisions")
    saved = artifact_dir(spark, "candidate_index", target)
    hiring_index(read_table(spark, data_dir, "candidates")).save(saved)
    decide = lambda valid: hiring_decisions(valid, NeighborIndex.load(valid.sparkSession, saved, "neighbor_id", ["hired"]))
    src = source_dir or data_dir
    _run(request_stream(spark, src), "hiring", decide, target)
    return _read(spark, target, HIRING_SCHEMA).select("request_id", "school", "year", "hired")
