"""A Parquet star schema with load batches, a manifest and atomic full reloads.

Layout under ``root``::

    _generations/                      one row per published generation
    g=<gen>/dim_data/lote=<load>/      the five tables, partitioned by load
    g=<gen>/.../fato_transacao/lote=<load>/
    g=<gen>/_manifest/lote=<load>/     (batch_id, arquivo_origem, loaded_at)
    g=<gen>/_staging/lote=<load>/      cleaned lines of a load (lineage cut)

``create`` makes the tables ahead of any data: each gets its fixed columns in
an empty part, ``lote=0``, and reads as an empty table until a load is
committed.

Readers see the newest *published* generation and, inside it, only loads
recorded in the manifest. Every attempt to load gets a number of its own and
writes dimensions and facts, then its manifest rows: an attempt stopped
midway stays invisible for good, and the next one, whatever files it is given,
never meets what the stopped one left. A full reload builds a new generation
and publishes it only when complete, so readers never see a mix of old and new
contents. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators.dimensions import DIM_CARDHOLDER, DIM_CATEGORY, DIM_DATE, DIM_MERCHANT, FACTS
from spendlake.session import path_exists

TABLES = [DIM_DATE, DIM_CARDHOLDER, DIM_CATEGORY, DIM_MERCHANT, FACTS]
MANIFEST = "_manifest"
STAGING = "_staging"
GENERATIONS = "_generations"
MANIFEST_SCHEMA = "batch_id bigint, arquivo_origem string, loaded_at timestamp"
TABLE_SCHEMAS = {
    DIM_DATE: "id_data int, data date, dia int, mes int, trimestre int, ano int, dia_semana string, nome_mes string",
    DIM_CARDHOLDER: "id_titular bigint, nome_titular string, final_cartao string",
    DIM_CATEGORY: "id_categoria bigint, nome_categoria string",
    DIM_MERCHANT: "id_estabelecimento bigint, nome_estabelecimento string",
    FACTS: (
        "id_transacao bigint, id_data int, id_titular bigint, id_categoria bigint, id_estabelecimento bigint, "
        "valor_brl decimal(15,2), valor_usd decimal(15,2), cotacao decimal(10,4), parcela_texto string, "
        "num_parcela int, total_parcelas int, arquivo_origem string, linha_origem int"
    ),
}


# Parts of tables that this process wrote, by warehouse: (generation, table, load). Only these may be removed again.
_written: dict[str, set[tuple[int, str, int]]] = defaultdict(set)

# Columns that trace a fact to its statement line; they are no part of the published layout.
LINEAGE_COLUMNS = ["linha_origem"]


def sql_type(kind: T.DataType) -> str:
    """A column's type in the words of the published layout."""
    if isinstance(kind, T.DecimalType):
        return f"NUMERIC({kind.precision},{kind.scale})"
    return {T.DateType: "DATE", T.IntegerType: "INTEGER", T.LongType: "INTEGER"}.get(type(kind), "VARCHAR")


class Warehouse:
    """The star schema stored under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The generation number is read once and refreshed only when this
        # instance changes it.
        self._generation: int | None = None
        self._generation_known = False

    # -- paths and existence -------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def gen_dir(self, gen: int) -> str:
        return self._path(f"g={gen}")

    def table_path(self, gen: int, table: str) -> str:
        return f"{self.gen_dir(gen)}/{table}"

    # -- generations ---------------------------------------------------------
    def current_generation(self) -> int | None:
        if not self._generation_known:
            path = self._path(GENERATIONS)
            if path_exists(self.spark, path):
                self._generation = self.spark.read.parquet(path).agg(F.max("geracao")).first()[0]
            self._generation_known = True
        return self._generation

    def new_generation(self) -> int:
        """A generation number that no earlier attempt used."""
        return max((self.current_generation() or 0) + 1, time.time_ns() // 1000)

    def publish(self, gen: int) -> None:
        """Make ``gen`` the generation readers see (a single appended row)."""
        row = [(int(gen), _dt.datetime.now())]
        self.spark.createDataFrame(row, "geracao bigint, publicado_em timestamp").coalesce(1).write.mode(
            "append"
        ).parquet(self._path(GENERATIONS))
        self._generation, self._generation_known = int(gen), True

    # -- manifest ------------------------------------------------------------
    def manifest(self, gen: int | None = None) -> DataFrame:
        """(batch_id, arquivo_origem, loaded_at) of committed batches."""
        gen = self.current_generation() if gen is None else gen
        path = self.table_path(gen, MANIFEST) if gen is not None else None
        if path is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self._read(path, MANIFEST_SCHEMA).drop("lote")

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, lote bigint").parquet(path)

    def committed(self, rows: DataFrame, gen: int | None = None) -> DataFrame:
        """Those ``rows`` whose ``lote`` is a load that the manifest records."""
        loads = self.manifest(gen).select(F.col("batch_id").alias("lote")).distinct()
        # Loads are few, however many files they name. Joined by a shuffle, all rows of a load would go to one task.
        return rows.join(F.broadcast(loads), "lote", "left_semi")

    def next_batch(self, gen: int) -> int:
        """A load number above all recorded ones that no earlier attempt used."""
        last = self.manifest(gen).agg(F.max("batch_id")).first()[0]
        return max(-1 if last is None else last, time.time_ns() // 1000) + 1

    def write_manifest(self, names: DataFrame, gen: int, batch: int) -> None:
        """Record a batch's base names; written last, it commits the batch."""
        rows = names.select("arquivo_origem").distinct().select(
            F.lit(batch).cast("long").alias("batch_id"), "arquivo_origem",
            F.current_timestamp().alias("loaded_at"),
        )
        self._write_partition(rows, gen, MANIFEST, batch)

    def seed_manifest(self, manifest: DataFrame, gen: int) -> None:
        """Adopt an existing manifest (batch_id, arquivo_origem, loaded_at) as committed batches."""
        rows = manifest.select(
            F.col("batch_id").cast("long"), "arquivo_origem", F.col("loaded_at").cast("timestamp")
        ).distinct()
        rows.withColumn("lote", F.col("batch_id")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("lote").parquet(self.table_path(gen, MANIFEST))

    # -- tables ----------------------------------------------------------------
    def _write_partition(self, df: DataFrame, gen: int, table: str, batch: int) -> None:
        _written[self.root].add((gen, table, batch))
        # All rows belong to one part, so they go to its folder without looking up each row's part.
        df.write.mode("overwrite").parquet(f"{self.table_path(gen, table)}/lote={int(batch)}")

    def write_table(self, df: DataFrame, table: str, gen: int, batch: int) -> None:
        self._write_partition(df, gen, table, batch)

    def create(self, gen: int | None = None) -> None:
        """Create the tables that do not exist yet, without rows; existing ones stay as they are.

        Without ``gen`` this is the current generation, and a warehouse that has none publishes its first one.
        """
        first = gen is None and self.current_generation() is None
        gen = gen or self.current_generation() or 1
        for name, schema in {**TABLE_SCHEMAS, MANIFEST: MANIFEST_SCHEMA}.items():
            path = self.table_path(gen, name)
            if not path_exists(self.spark, path):
                self.spark.createDataFrame([], schema).write.parquet(f"{path}/lote=0")
        if first:
            self.publish(gen)

    def table(self, table: str, gen: int | None = None, with_load: bool = False) -> DataFrame:
        """A table's rows from committed loads (``with_load``: and ``lote``, their load's number); none before a first load."""
        gen = self.current_generation() if gen is None else gen
        if gen is None or not path_exists(self.spark, path := self.table_path(gen, table)):
            rows = self.spark.createDataFrame([], f"{TABLE_SCHEMAS[table]}, lote bigint")
        else:
            rows = self.committed(self._read(path, TABLE_SCHEMAS[table]), gen)
        return rows if with_load else rows.drop("lote")

    def star(self, gen: int | None = None) -> dict[str, DataFrame]:
        """The five tables by name."""
        gen = self.current_generation() if gen is None else gen
        return {t: self.table(t, gen) for t in TABLES}

    def describe(self) -> DataFrame:
        """One row per table column: tabela, posicao (from 1), coluna, tipo, linhas and nulos."""
        rows = []
        for name, df in self.star().items():
            fields = [f for f in df.schema.fields if f.name not in LINEAGE_COLUMNS]
            n, *nulls = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f.name).isNull()) for f in fields]).first()
            rows += [
                (name, k, f.name, sql_type(f.dataType), n, missing)
                for k, (f, missing) in enumerate(zip(fields, nulls, strict=True), start=1)
            ]
        return self.spark.createDataFrame(
            rows, "tabela string, posicao int, coluna string, tipo string, linhas bigint, nulos bigint"
        )

    def reclaim(self) -> DataFrame:
        """Remove what no reader of the current warehouse can reach; (tabela, linhas, bytes_liberados) of each table.

        That is replaced generations and loads that stopped before their manifest, as far as this process wrote them:
        parts written by other processes stay. Readers that still use a replaced generation must be done, and so must
        the writer.
        """
        gen = self.current_generation()
        # Loads are few: one for each run of a load job.
        recorded = {r["batch_id"] for r in self.manifest(gen).select("batch_id").distinct().collect()}
        freed = dict.fromkeys(TABLES, 0)
        for part in sorted(_written[self.root]):
            made_in, table, load = part
            if made_in == gen and load in recorded:
                continue
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.table_path(made_in, table)}/lote={load}")
            files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if files.exists(folder):
                size = files.getContentSummary(folder).getLength()
                files.delete(folder, True)
                if table in freed:
                    freed[table] += size
            _written[self.root].discard(part)
        rows = [(name, df.count(), freed[name]) for name, df in self.star(gen).items()]
        return self.spark.createDataFrame(rows, "tabela string, linhas bigint, bytes_liberados bigint")

    def batch_table(self, table: str, gen: int, batch: int) -> DataFrame:
        """One batch's rows (used right after writing them)."""
        return self._read(self.table_path(gen, table), TABLE_SCHEMAS[table]).where(F.col("lote") == batch).drop("lote")

    def stage(self, df: DataFrame, gen: int, batch: int) -> DataFrame:
        """Write ``df`` as the batch's staging table and read it back (cuts the lineage)."""
        path = self.table_path(gen, STAGING)
        self._write_partition(df, gen, STAGING, batch)
        schema = df.withColumn("lote", F.lit(None).cast("long")).schema
        return self.spark.read.schema(schema).parquet(path).where(F.col("lote") == batch).drop("lote")
