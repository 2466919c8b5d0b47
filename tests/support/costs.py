"""Helpers for measuring Spark shuffle and input metrics and generating bulk synthetic records."""

from pyspark.sql.functions import col, lit, sha2

from tests.support import builders as make


def measure_shuffle_bytes(spark, action):
    """Call `action` and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark, action):
    """Call `action` and return the number of rows it reads from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_next_job_id():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    action()
    jobs = map(tracker.getJobInfo, range(first_job_id, get_next_job_id()))
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_large_records(spark, **overrides):
    """Build 20,000 records for one symbol and date whose URLs alone exceed 2 MB when shuffled."""
    literal_columns = {
        name: lit(value)
        for name, value in make.record(**overrides).items()
        if name != "id"
    }
    url = sha2(col("id").cast("string"), 512)
    return spark.range(20_000).withColumns(literal_columns | {"url": url})
