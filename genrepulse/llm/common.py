"""What the corpus operators share: table access, scratch tables, columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.session import scratch_path

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def named(column: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def as_record(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct.

    Operators carry their input in it, so that input columns never clash with
    the columns they add on the way.
    """
    return F.struct(*[named(c) for c in df.columns]).alias("record")


def unpack(df: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """Input ``columns`` from ``record`` followed by ``results``.

    A result replaces an input column of the same name.
    """
    taken = {name.lower() for name in results}
    kept = [
        F.col("record").getField(c).alias(c) for c in columns if c.lower() not in taken
    ]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


class ScratchTables:
    """Tables one run writes to the shared checkpoint folder to cut lineage.

    A written table survives the loss of any executor and is computed once.
    ``drop`` deletes one that nothing reads any more; those that a returned
    DataFrame still reads stay in the folder.

    Spark judges by the size of the files whether a table is small enough to be
    copied to every executor.  Rows that are compressed, or exploded later, take
    many times that.  With ``copied=False`` joins shuffle the tables instead, so
    none has to fit into the driver's memory.
    """

    def __init__(self, spark: SparkSession, job: str, copied: bool = True) -> None:
        self._spark = spark
        self._copied = copied
        self._path = scratch_path(spark, job)
        self._made: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self._path}/{len(self._made):03d}"
        df.write.option("compression", "zstd").parquet(path)
        self._made.append(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        if not self._copied:
            table = table.hint("merge")
        table.scratch_location = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = table.scratch_location
        if path in self._made:
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            conf = self._spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
