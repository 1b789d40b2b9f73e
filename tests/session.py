"""SparkSession setup for the test suite."""

from pyspark.sql import SparkSession

# Thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(base_dir):
    """Create a local SparkSession for tests.

    Failed tasks are retried once to mimic a cluster. The time zone is deliberately far from UTC.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", f"{base_dir}/warehouse")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{base_dir}/shared")
    return session
