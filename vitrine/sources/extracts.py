"""Reading the raw extracts under their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources.schemas import EXTRACT_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or holds it under another type."""


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: list[str], schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if any Parquet file lacks a declared column or holds another type.

    Spark takes a folder's schema from one file and reads columns missing in the others as NULL.
    """
    def problem(file: str) -> str | None:
        try:
            check_schema(file, spark.read.parquet(file).schema, schema)
        except SchemaMismatch as found:
            return str(found)
        return None

    # Each footer is read by a small task on the executors.
    with ThreadPoolExecutor(max_workers=32) as pool:
        problems = list(filter(None, pool.map(problem, files)))
    if problems:
        raise SchemaMismatch("; ".join(problems))


def ingest_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 name: str | None = None, **options: str) -> DataFrame:
    """Load one raw table under ``schema``.

    The footer of every Parquet file is checked against the declared schema first (a metadata
    read, no data scan). CSV is parsed with the schema in FAILFAST mode, so a malformed value stops
    the job instead of silently becoming NULL.
    """
    label = name or path
    if fmt == "parquet":
        found = spark.read.parquet(path)
        files = found.inputFiles()
        if len(files) > 1:
            check_files(spark, files, schema)
        else:
            check_schema(label, found.schema, schema)
        return found.select(*schema.fieldNames())
    if fmt == "csv":
        opts = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"}
        opts.update(options)
        return spark.read.schema(schema).options(**opts).csv(path)
    reader = spark.read.schema(schema).options(**options).format(fmt)
    return reader.load(path)


class _Extract:
    """One extract, read and schema-checked on first use."""

    def __set_name__(self, owner, name):
        self.name = name

    def __get__(self, extracts, owner=None):
        if extracts is None:
            return self
        frames = extracts._frames
        if self.name not in frames:
            frames[self.name] = extracts._load(self.name)
        return frames[self.name]


class Extracts:
    """The nine raw extracts of one refresh, as lazy DataFrames.

    Built from given DataFrames, or from a loader that reads a table the first time a job
    touches it, so a job reads (and checks) only the extracts it uses.
    """

    shop_orders = _Extract()
    order_lines = _Extract()
    order_payments = _Extract()
    order_reviews = _Extract()
    buyers = _Extract()
    products = _Extract()
    sellers = _Extract()
    category_names = _Extract()
    state_regions = _Extract()

    def __init__(self, loader=None, spark: SparkSession | None = None, **frames: DataFrame):
        unknown = set(frames) - set(EXTRACT_SCHEMAS)
        if unknown:
            raise TypeError(f"not extracts: {sorted(unknown)}")
        if loader is None and set(frames) != set(EXTRACT_SCHEMAS):
            raise TypeError("extracts without a loader need all nine tables")
        self._frames = dict(frames)
        self._loader = loader
        self._spark = spark

    def _load(self, name: str) -> DataFrame:
        return self._loader(name)

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        if self._frames:
            return next(iter(self._frames.values())).sparkSession
        return self.shop_orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """All nine tables; tables not read yet are read together in parallel."""
        missing = [n for n in EXTRACT_SCHEMAS if n not in self._frames]
        if missing:
            # Listing files and reading footers is driver-side I/O.
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                for name, frame in zip(missing, pool.map(self._load, missing)):
                    self._frames[name] = frame
        return {name: self._frames[name] for name in EXTRACT_SCHEMAS}


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def load_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Extracts:
    """The nine extracts of ``source_dir`` (``<name>.<fmt>`` each) under declared schemas; each
    is read, and its schema checked, when a job first uses it."""

    def load(name: str) -> DataFrame:
        return ingest_table(spark, extract_path(source_dir, name, fmt), EXTRACT_SCHEMAS[name],
                            fmt, name=name)

    return Extracts(loader=load, spark=spark)


def as_extracts(spark: SparkSession, source: "str | Extracts") -> Extracts:
    """Accept a folder of extracts or an already loaded ``Extracts``."""
    if isinstance(source, Extracts):
        return source
    return load_extracts(spark, source)
