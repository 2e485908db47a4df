"""File readers and stage writers for the raw text sources.

Raw sources arrive as tab-separated text (the clinical variant dump, mutation annotation
files, nomenclature and driver tables). They are read as strings with a header, the
declared columns are selected by name, pandas-style missing-value tokens are nulled and
the values cast by name (never by position). Mutation files are checked for the gzip
magic bytes, so a misnamed file is still decoded; gzip text is not splittable, so a large
dump should be landed once as Parquet and read from there.

Stages are versioned: every write lands in a new ``_versions/version=<time-ordered id>``
folder under the stage path and readers take the newest, so a rerun replaces earlier output
for its readers without deleting anything (a failed rerun leaves the previous version
current, and nothing under a caller's path is ever removed). Spark skips folders whose name
starts with an underscore, so a plain read of the stage path cannot add versions up.
"""

from __future__ import annotations

import itertools
import logging
import re
import time
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.operators.ordering import file_line_order, first_in_splits
from variantlab.session import ship_package
from variantlab.sources.lines import content_lines, file_headers, named_fields
from variantlab.sources.tables import (
    CLINVAR_SCHEMA,
    HGNC_SCHEMA,
    INTOGEN_SCHEMA,
    MUTATION_SCHEMA,
    MissingColumnsError,
    require_columns,
)

# Texts that pandas reads as missing besides the empty field (its default NA tokens).
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

MAF_REQUIRED = [
    "Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
    "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode",
]


def null_tokens(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS) & (c != F.lit("")), c)


def typed(name: str, dtype: T.DataType) -> Column:
    text = null_tokens(F.col(f"`{name}`"))
    if isinstance(dtype, T.StringType):
        return text.alias(name)
    return text.try_cast("double").try_cast(dtype).alias(name) if isinstance(dtype, T.LongType) \
        else text.try_cast(dtype).alias(name)


def read_tsv(spark: SparkSession, paths: str | Sequence[str], comment: str | None = None) -> DataFrame:
    """Tab-separated text with a header, every column read as a string."""
    reader = (spark.read.option("sep", "\t").option("header", "true").option("quote", "\u0000")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def unescaped(text: Column) -> Column:
    r"""A field in which \\t, \\n, \\r and \\\\ stand for a tab, line feed, carriage return and backslash."""
    signs = lambda part: F.replace(F.replace(F.replace(part, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    whole = F.array_join(F.transform(F.split(text, r"\\\\"), signs), "\\")
    return F.when(F.contains(text, F.lit("\\")), whole).otherwise(text)


def read_records(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, what: str,
                 aliases: Mapping[str, str] | None = None, escaped: bool = False) -> DataFrame:
    """The columns of ``schema`` from tab-separated files, each read by its own header.

    A file that lacks a column is an error. ``aliases`` maps a column to another name that a
    header may use; with ``escaped``, fields may hold tabs and line breaks (see ``unescaped``).
    Input order is kept as ``row_order`` where the schema has it: the line number across the
    files in path order, headers not counted, assigned at the scan before any shuffle
    (``file_line_order``).
    """
    fields = [f for f in schema.fields if f.name != "row_order"]
    names = [f.name for f in fields]
    text = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    lines = content_lines(
        file_line_order(text.select(F.col("_metadata.file_path").alias("file_no"), F.col("value").alias("line")), "line_id")
    )
    # a file's header is the first content line of one of its splits: these few lines are found in one pass
    firsts = first_in_splits(text, F.nullif("value", F.lit("")), "line_id").toDF("file_no", "line_id", "line")
    headers = file_headers(firsts, names, aliases)
    require_in_files(headers, what)
    before = headers.select("file_no", F.row_number().over(Window.orderBy("file_no")).alias("headers"))  # one row a file
    rows = named_fields(lines, headers, names).join(before, "file_no")
    if escaped:
        rows = rows.withColumns({name: unescaped(F.col(name)) for name in names})
    order = [(F.col("line_id") - F.col("headers")).alias("row_order")] if "row_order" in schema.fieldNames() else []
    return rows.select(*[typed(f.name, f.dataType) for f in fields], *order)


def read_clinvar(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The clinical variant dump: keeps the 19 named columns, '#AlleleID' read as AlleleID."""
    return read_records(spark, paths, CLINVAR_SCHEMA, "clinical variant file", {"AlleleID": "#AlleleID"})


def require_in_files(headers: DataFrame, what: str) -> None:
    """Fail with the first file that lacks a column."""
    lacking = headers.filter(F.size("missing") > 0).orderBy("file_no").first()
    if lacking:
        raise MissingColumnsError(f"{what} {lacking['file_no']} lacks: {', '.join(lacking['missing'])}")


GZIP_MAGIC = b"\x1f\x8b"
#: zlib's number for gzip data, and the text that is unpacked at once.
GZIP_FORMAT, UNPACK_BYTES = 31, 1 << 22


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Data files behind paths, globs or folders (hidden '_' and '.' files skipped)."""
    out = []
    for p in [paths] if isinstance(paths, str) else paths:
        hpath, fs = _hadoop_fs(spark, p)
        for status in fs.globStatus(hpath) or []:
            if status.isDirectory():
                it = fs.listFiles(status.getPath(), True)
                while it.hasNext():
                    out.append(it.next().getPath().toString())
            else:
                out.append(status.getPath().toString())
    return sorted(f for f in out if not f.rsplit("/", 1)[-1].startswith(("_", ".")))


def _text_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file_no, line_id, line) of text files, by Spark's own splittable reader."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    return spark.read.text(files).select(F.col("_metadata.file_path").alias("file_no"), place.alias("line_id"), F.col("value").alias("line"))


def _is_gzip(spark: SparkSession, path: str) -> bool:
    """Whether the file begins as gzip data do; reads two bytes."""
    hpath, fs = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(max(0, stream.read()) for _ in GZIP_MAGIC) == GZIP_MAGIC
    finally:
        stream.close()


def _numbered(path: str, start: int, lines: list[str]) -> pa.RecordBatch:
    at = pa.array(range(start, start + len(lines)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([path] * len(lines), pa.string()), at, pa.array(lines, pa.string())], ["file_no", "at", "line"])


def _unpacked_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """As ``_text_lines``, for gzip files whose name doesn't end in .gz.

    Spark cuts their bytes at line feeds like any text. Put in order again and joined by line
    feeds, they are unpacked piece by piece, so a file of any size needs little memory.
    """
    place = [F.col("_metadata.file_path").alias("file_no"), F.col("_metadata.file_block_start").alias("block")]
    pieces = spark.read.option("lineSep", "\n").text(files).select(
        *place, F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("piece")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, unzip, rest, at = None, None, b"", 0
        for batch in batches:
            for name, run in itertools.groupby(zip(batch.column("file_no").to_pylist(), batch.column("piece").to_pylist()), lambda row: row[0]):
                if name != path:
                    if rest:
                        yield _numbered(path, at, [rest.decode("utf-8", "replace")])
                    path, unzip, rest, at = name, zlib.decompressobj(GZIP_FORMAT), b"", 0
                packed = b"".join(piece + b"\n" for _, piece in run)
                while packed:
                    if unzip.eof:  # a file may hold several packed parts
                        unzip = zlib.decompressobj(GZIP_FORMAT)
                    text = rest + unzip.decompress(packed, UNPACK_BYTES)
                    packed = unzip.unconsumed_tail or (unzip.unused_data if unzip.unused_data != b"\n" else b"")
                    *lines, rest = text.split(b"\n")
                    yield _numbered(path, at, [line.rstrip(b"\r").decode("utf-8", "replace") for line in lines])
                    at += len(lines)
        if rest:
            yield _numbered(path, at, [rest.decode("utf-8", "replace")])

    ship_package(spark)
    in_order = pieces.repartition("file_no").sortWithinPartitions("file_no", "block", "at")
    lines = in_order.select("file_no", "piece").mapInArrow(unpack, "file_no string, at bigint, line string")
    return lines.select("file_no", F.struct(F.lit(0).cast("bigint").alias("block"), "at").alias("line_id"), "line")


def _misnamed_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """As ``_text_lines``, for plain text files that are named .gz, of at most 2 GB each."""
    whole = spark.read.format("binaryFile").load(files).select(F.col("path").alias("file_no"), F.split(F.col("content").cast("string"), "\r?\n").alias("lines"))
    lines = whole.select("file_no", F.posexplode("lines").alias("at", "line"))
    return lines.select("file_no", F.struct(F.lit(0).cast("bigint").alias("block"), F.col("at").cast("bigint").alias("at")).alias("line_id"), "line")


def read_maf(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Mutation annotation files as one table of mutation calls, by column name.

    '#' comment lines are skipped. Every file's own header says where its columns are; a file
    that lacks one of the nine required ones is an error, other columns of the mutation table
    are null where a file lacks them. Whether a file is compressed is decided by its content,
    whatever its name says. Spark's own text reader unpacks files that are named .gz rightly.
    """
    files = list_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"no mutation annotation files under {paths}")
    names = MAF_REQUIRED + [c for c in MUTATION_SCHEMA.fieldNames() if c not in MAF_REQUIRED]
    named = [f for f in files if f.endswith(".gz")]
    with ThreadPoolExecutor(16) as peek:
        misnamed = [f for f, is_gzip in zip(named, peek.map(lambda f: _is_gzip(spark, f), named)) if not is_gzip]
    readable, packed, parts = sorted(set(files) - set(misnamed)), [], []
    if misnamed:
        lines = content_lines(_misnamed_lines(spark, misnamed), "#")
        parts.append((lines, file_headers(lines, names)))
    if readable:
        lines = content_lines(_text_lines(spark, readable), "#")
        headers = file_headers(lines, names)
        gzipped = headers.filter(F.col("header").startswith("\x1f"))
        packed = [r["file_no"] for r in gzipped.select("file_no").collect()]  # misnamed files only
        parts.append((lines, headers.join(gzipped.select("file_no"), "file_no", "left_anti")))
    if packed:
        lines = content_lines(_unpacked_lines(spark, packed), "#")
        parts.append((lines, file_headers(lines, names)))
    frames = []
    for lines, headers in parts:
        needed = F.array_intersect("missing", F.array(*[F.lit(c) for c in MAF_REQUIRED]))
        require_in_files(headers.withColumn("missing", needed), "mutation annotation file")
        frames.append(named_fields(lines, headers, names))
    raw = reduce(DataFrame.unionByName, frames)
    return raw.select(
        *[null_tokens(F.col(c)).alias(c) for c in names if c != "End_Position"],
        null_tokens(F.col("End_Position")).try_cast("double").try_cast("long").alias("End_Position"),
    )


def read_hgnc(spark: SparkSession, path: str) -> DataFrame:
    """Gene nomenclature TSV: validates and keeps the 12 declared columns plus file order."""
    raw = read_tsv(spark, path)
    fields = [f for f in HGNC_SCHEMA.fields if f.name != "row_order"]
    require_columns(raw, [f.name for f in fields], "gene nomenclature file")
    ordered = file_line_order(raw, "row_order")
    return ordered.select(*[typed(f.name, f.dataType) for f in fields], "row_order")


def read_intogen(spark: SparkSession, root: str, file_name: str = "Compendium_Cancer_Genes.tsv") -> DataFrame:
    """Driver-gene compendium found at any depth under ``root``.

    None found is an error; with several releases only the first path (in sorted order)
    is read, since reading all would double-count records, and a warning names it.
    """
    finder = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_name)
        .load(root)
        .select("path")
    )
    first = finder.agg(F.min("path").alias("p"), F.count("*").alias("n")).first()
    if first is None or first["p"] is None:
        raise FileNotFoundError(f"no {file_name} under {root}")
    if first["n"] > 1:
        logging.getLogger(__name__).warning("%d files named %s under %s; reading only %s", first["n"], file_name, root, first["p"])
    raw = read_tsv(spark, first["p"])
    if "%_SAMPLES_COHORT" in raw.columns:
        raw = raw.withColumnRenamed("%_SAMPLES_COHORT", "PCT_SAMPLES_COHORT")
    require_columns(raw, INTOGEN_SCHEMA.fieldNames(), "driver-gene file")
    return raw.select(*[null_tokens(F.col(c)).alias(c) for c in INTOGEN_SCHEMA.fieldNames()])


VERSIONS, VERSION_KEY = "_versions", "version"
_VERSION_IN_PATH = re.compile(rf"/{VERSION_KEY}=([0-9]{{20}}-[0-9a-f]{{8}})/")


def _new_version() -> str:
    """A folder name that sorts after every earlier one: wall-clock nanoseconds and a tag."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version_folder(path: str) -> str:
    """The folder, not there yet, for a new version of the stage at ``path``."""
    return f"{path.rstrip('/')}/{VERSIONS}/{VERSION_KEY}={_new_version()}"


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path`` that Spark has finished writing."""
    marks, fs = _hadoop_fs(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    return [s.getPath().getParent().toString() for s in fs.globStatus(marks) or []]


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest version written under the stage ``path``.

    Only the versions are listed (no data is read); a path with no finished one is an error.
    """
    folder = f"{path.rstrip('/')}/{VERSIONS}"
    # a finished write leaves this marker, so only one file of each version is listed
    versions, fs = _hadoop_fs(spark, f"{folder}/{VERSION_KEY}=*/_SUCCESS")
    found = [m.group(1) for s in fs.globStatus(versions) or [] for m in [_VERSION_IN_PATH.search(s.getPath().toString())] if m]
    if not found:
        raise FileNotFoundError(f"no stage version under {path}")
    return f"{folder}/{VERSION_KEY}={max(found)}"


def read_current(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """The newest version of a stage written by ``write_stage``."""
    folder = current_version(spark, path)
    if fmt == "csv":
        return read_stage(spark, folder, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(folder) if fmt == "json" else reader.parquet(folder)


def read_stage(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """A comma-separated stage folder with a header; a missing path is an error."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(folder)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the stage at ``path`` and return that version's folder.

    The folder is new, so the write never replaces or deletes existing files; readers
    switch to it through ``current_version``. CSV keeps a header and quotes by doubling.
    """
    folder = new_version_folder(path)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        (writer.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(folder))
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(folder)
    else:
        writer.parquet(folder)
    return folder


def write_report(df: DataFrame, path: str) -> str:
    """Write a small report (metrics, summary, manifest) as JSON Lines, nulls kept."""
    return write_stage(df, path, "json")


def stored_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a JSON report and return the stored rows, read with ``df``'s schema."""
    folder = write_report(df, path)
    return df.sparkSession.read.schema(df.schema).json(folder)


__all__ = [
    "MISSING_TOKENS", "MissingColumnsError", "read_clinvar", "read_hgnc", "read_intogen", "read_maf",
    "current_version", "read_current", "read_stage", "read_tsv", "stored_report", "write_report", "write_stage",
]
