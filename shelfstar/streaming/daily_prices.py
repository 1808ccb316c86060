"""Running mean price per product and survey day over the incoming survey stream.

A stateful streaming aggregation keeps, per (product, day), the number of
rows, the number of priced rows and the exact sum of prices.  Late rows
update their own day.  Each trigger's changed groups are appended to an
updates table as one batch per epoch (an epoch replayed after a crash is
recognised and skipped), and the current result takes the latest update of
every group.  A stream with a new checkpoint counts from the start again, and its
updates take the place of the older stream's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, DateType, StructField, StructType

from shelfstar.plans.survey import typed_observations
from shelfstar.sources.storage import Table
from shelfstar.streaming.deliveries import stream_id

# DuckDB statement of the drained result: per (product, day) over every
# survey line (repeats included), the rows, the priced rows and their mean.
DAILY_PRICES_SQL = """
SELECT regexp_replace(CODIGO_PRODUTO, '\\.0$', '')::BIGINT AS cd_produto,
       strptime(DATA_PESQUISA, '%d/%m/%Y')::DATE AS dt_pesquisa,
       count(*)::BIGINT AS n_obs,
       count(PRECO_PESQUISADO)::BIGINT AS n_priced,
       sum(replace(PRECO_PESQUISADO, ',', '.')::DECIMAL(12,2))::DOUBLE / count(PRECO_PESQUISADO) AS avg_price
FROM survey_raw
GROUP BY 1, 2
"""

UPDATES_SCHEMA = StructType([
    StructField("cd_produto", LongType()), StructField("dt_pesquisa", DateType()),
    StructField("n_obs", LongType()), StructField("n_priced", LongType()),
    StructField("sum_price", DecimalType(22, 2)), StructField("epoch", LongType())])


def running_daily_totals(lines: DataFrame) -> DataFrame:
    """Stateful per-(product, day) totals of a stream of survey lines."""
    typed = typed_observations(lines)
    return typed.groupBy("cd_produto", "dt_pesquisa").agg(
        F.count(F.lit(1)).alias("n_obs"), F.count("vl_preco_pesquisado").alias("n_priced"),
        F.sum("vl_preco_pesquisado").alias("sum_price"))


def updates_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/updates", UPDATES_SCHEMA)


def run_daily_price_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint_dir: str,
                           available_now: bool = True):
    """Run the running aggregation, appending each epoch's changed groups."""
    table = updates_table(spark, root)

    def publish(changed: DataFrame, epoch: int) -> None:
        label = f"{stream_id(lines.sparkSession, checkpoint_dir)}-epoch{epoch:012d}"
        if any(b[1] == label for b in table.batches()):
            return
        table.append(changed.withColumn("epoch", F.lit(epoch).cast("long")), label)

    writer = (running_daily_totals(lines).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of every (product, day), as mean prices."""
    updates = updates_table(spark, root).read_partitions("true", with_batch=True)
    latest = updates.groupBy("cd_produto", "dt_pesquisa").agg(
        F.max_by(F.struct("n_obs", "n_priced", "sum_price"), "batch").alias("t"))
    return latest.select("cd_produto", "dt_pesquisa", F.col("t.n_obs").alias("n_obs"),
                         F.col("t.n_priced").alias("n_priced"),
                         (F.col("t.sum_price").cast("double") / F.col("t.n_priced")).alias("avg_price"))
