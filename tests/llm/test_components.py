"""Tables that are saved on the way to a result."""
import time

from clickweave.llm.components import saved


def test_shuffled_data_of_a_saved_table_is_deleted(spark):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before = files()
    table = saved(spark.range(1_000).groupBy("id").count())
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1_000
