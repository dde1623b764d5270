"""Streaming model inference on incoming complaint updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ByteType, DoubleType, LongType

from plaintscope.model.labels import FEATURES
from plaintscope.model.relief import ReliefModel
from plaintscope.operators.revisions import usable_updates
from plaintscope.runtime.filesystem import PathType, join, make_dirs
from plaintscope.runtime.scratch import stash, temporary_dir
from plaintscope.schema import UPDATE_SCHEMA, build_schema
from plaintscope.sources.files import write_parquet
from plaintscope.streaming.source import FileStreamSource
from plaintscope.streaming.state import deduplicate_stream, create_stateful_session

SCORE_SCHEMA = build_schema(
    update_id=LongType(),
    complaint_id=LongType(),
    probability=DoubleType(),
    prediction=ByteType(),
)


def score_updates(
    spark: SparkSession,
    updates: FileStreamSource,
    model_path: PathType,
    target: PathType,
) -> StreamingQuery:
    """Score each usable update with a saved model and append to the Parquet table ``target``.

    The stream is deduplicated first. Each micro-batch is then materialised before scoring so that
    skewed categories can be counted and split. Output is partitioned by ``batch``, the batch ID,
    so a replayed batch overwrites its own partition.
    """
    session = create_stateful_session(spark)
    model = ReliefModel.load(session, model_path)
    make_dirs(spark, target)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_dir(spark, "score-batch") as scratch_dir:
            scored_df = model.score(stash(batch_df, join(scratch_dir, "versions")))
            write_parquet(
                scored_df.select(*SCORE_SCHEMA.names), join(target, f"batch={batch_id}")
            )

    usable_df = usable_updates(updates.read(session, UPDATE_SCHEMA))
    deduped_df = deduplicate_stream(
        usable_df.select("update_id", "complaint_id", *FEATURES), ["update_id"]
    )
    return updates.start(deduped_df.writeStream.foreachBatch(score_batch))
