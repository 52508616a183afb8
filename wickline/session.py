"""SparkSession configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Performance settings only. None of them affect results.
DEFAULT_SPARK_CONF = {
    # The default INT96 has no min/max statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ticks and JSON compress so well that even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A small batch can still span many day partitions, so keep the write parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of day partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # A cycle repeatedly uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of symbols, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with tuned defaults. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def configured(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily override the shuffle partition count. ``None`` keeps the current value."""
    return configured(
        spark, SHUFFLE_PARTITIONS, num_partitions or get_shuffle_partitions(spark)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Return all results or raise the first error."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def release_driver_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the OS, if supported.

    After compiling many plans, the C allocator retains hundreds of megabytes outside the JVM heap.
    """
    jvm = spark._jvm

    def to_java_array(element_type, values):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        java_array[:] = values
        return java_array

    with suppress(Py4JError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        empty_args = [to_java_array(jvm.Object, []), to_java_array(jvm.String, [])]
        invoke_args = to_java_array(
            jvm.Object, [mbean_name, "systemTrimNativeHeap", *empty_args]
        )
        # Py4J cannot access methods of unexported Java classes, so invoke through the interface.
        arg_types = jvm.org.apache.commons.lang3.ClassUtils.toClass(invoke_args)
        interface = jvm.Class.forName("javax.management.MBeanServer")
        interface.getMethod("invoke", arg_types).invoke(mbean_server, invoke_args)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
