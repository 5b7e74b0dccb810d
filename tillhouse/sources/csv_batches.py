"""Read and write daily CSV exports, stored as ``batch_date=DATE/ENTITY.csv`` at any depth under a directory."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
)

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions import csv_text
from tillhouse.functions.payloads import to_payload
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.layout import repartition_for_write
from tillhouse.sources import csv_lines
from tillhouse.sources.folders import Folder, Location

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve values verbatim. By default, a NUL character would act as an escape.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default, a file stream ignores files a week older than the newest one, which would drop late uploads.
_MAX_FILE_AGE = "36500d"

_MAX_CONCURRENT_RENAMES = 8

# Limits files to tens of megabytes, small enough for a single task to read if they contain multiline values.
_MAX_RECORDS_PER_FILE = 250_000

# Quote counting requires a shuffle, which only pays off for files with more input splits than this.
_MAX_WHOLE_FILE_SPLITS = 4


class _ReadMode(Enum):
    IN_SPLITS = auto()
    BY_COUNTING_QUOTES = auto()
    WHOLE = auto()


class _FileFormat(NamedTuple):
    """Grouping key for files that can be read in a single scan."""

    entity_name: str
    header: tuple[str, ...]
    reading: _ReadMode


@dataclass(frozen=True)
class CsvExportReader:
    """Reader that groups CSV exports by header, since a source may add or reorder columns at any time.

    A single splittable text scan finds each file's header and detects multiline quoted values. Files without them
    are read in normal input splits. Large multiline files are split by counting quotes, so only small or incorrectly
    quoted ones are read whole by a single task. Files whose header contains none of the entity's fields are skipped
    and listed in ``unreadable``.
    """

    spark: SparkSession
    files: Mapping[_FileFormat, Sequence[str]]
    unreadable: Sequence[str]

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        raw_dir: Location,
        entities: Sequence[Entity] = ENTITIES,
    ) -> CsvExportReader:
        """Create a reader for the entities' files from one directory listing. A missing directory counts as empty."""
        if not Folder(spark, raw_dir).exists():
            return cls(spark, {}, [])
        return cls._of_lines(
            spark.read.options(**_build_file_filter_options(entities)).text(
                str(raw_dir), lineSep="\n"
            ),
            entities,
        )

    @classmethod
    def of_arrivals(
        cls, batch_df: DataFrame, entities: Sequence[Entity] = ENTITIES
    ) -> CsvExportReader:
        """Create a reader for the files in a micro-batch from :func:`stream_new_files`."""
        spark = batch_df.sparkSession
        paths = [_escape_glob(path) for [path] in batch_df.collect()]
        if not paths:
            return cls(spark, {}, [])
        return cls._of_lines(
            spark.read.text(paths, lineSep="\n", recursiveFileLookup=True), entities
        )

    @classmethod
    def _of_lines(
        cls, lines_df: DataFrame, entities: Sequence[Entity]
    ) -> CsvExportReader:
        spark = lines_df.sparkSession
        file_infos = sorted(_describe_files(lines_df).collect())
        max_bytes = (
            _MAX_WHOLE_FILE_SPLITS
            * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        # Also count quotes in CRLF files, where Spark's CSV reader would convert a CRLF inside a value to LF.
        quote_count_urls = {
            file.url
            for file in file_infos
            if not file.line_per_record and (file.size > max_bytes or file.crlf)
        }
        if quote_count_urls:
            quote_count_urls -= csv_lines.with_stray_quotes(
                spark, [_escape_glob(unquote(url)) for url in quote_count_urls]
            )

        entity_by_filename = {f"{entity.name}.csv": entity for entity in entities}
        paths_by_format = defaultdict(list)
        unreadable = []
        for url, _, first_line, _, line_per_record in file_infos:
            entity, header = entity_by_filename[
                unquote(url).rpartition("/")[2]
            ], _parse_header(first_line)
            if entity.fields.keys() & header:
                multiline_mode = (
                    _ReadMode.BY_COUNTING_QUOTES
                    if url in quote_count_urls
                    else _ReadMode.WHOLE
                )
                file_format = _FileFormat(
                    entity.name,
                    header,
                    _ReadMode.IN_SPLITS if line_per_record else multiline_mode,
                )
                paths_by_format[file_format].append(_escape_glob(unquote(url)))
            else:
                log.warning(
                    "%s is left out: its first line names none of the fields of %s",
                    url,
                    entity.name,
                )
                unreadable.append(url)
        return cls(spark, paths_by_format, unreadable)

    def payloads(self, entity: Entity) -> DataFrame:
        """Return records as ``payload`` and ``source_file``, preserving undeclared columns for later parsing."""
        return self._read(
            entity, "payload string", lambda columns: [to_payload(columns)]
        )

    def texts(self, entity: Entity) -> DataFrame:
        """Return the declared fields as strings, plus ``batch_date``. Fields missing from a file are null."""
        null_string = lit(None).cast("string")
        df = self._read(
            entity,
            entity.text_schema,
            lambda columns: [columns.get(name, null_string) for name in entity.fields],
        )
        return df.select(
            *entity.fields, extract_batch_date("source_file").alias("batch_date")
        )

    def _read(
        self,
        entity: Entity,
        schema: str,
        projection: Callable[[dict[str, Column]], list[Column]],
    ) -> DataFrame:
        """Apply ``projection`` to each file's columns, keyed by name. Duplicate names resolve to the first column."""
        empty_df = literal_frame(self.spark, [], f"{schema}, source_file string")
        dfs = []
        for file_format, paths in self.files.items():
            if file_format.entity_name == entity.name:
                columns = {
                    name: col(f"c{file_format.header.index(name)}")
                    for name in file_format.header
                }
                dfs.append(
                    self._by_position(file_format, paths)
                    .select(*projection(columns), "url")
                    .toDF(*empty_df.columns)
                )
        return union_all(dfs or [empty_df])

    def _by_position(self, file_format: _FileFormat, paths: Sequence[str]) -> DataFrame:
        """Read records into positional columns ``c0``, ``c1``, etc., plus the source file's ``url``."""
        positions = range(len(file_format.header))
        if file_format.reading is _ReadMode.BY_COUNTING_QUOTES:
            # Use a generator expression (explode) so each record is parsed once rather than once per column.
            values = explode(array(csv_text.values(col("record")))).alias("values")
            records_df = csv_lines.read_records(self.spark, paths).select(
                values, "file_path"
            )
            return records_df.selectExpr(
                *(f"nullif(get(values, {i}), '') AS c{i}" for i in positions),
                "file_path AS url",
            )
        reader = self.spark.read.schema(
            ", ".join(f"c{i} string" for i in positions)
        ).options(**_CSV_OPTIONS)
        df = reader.csv(
            paths,
            multiLine=file_format.reading is _ReadMode.WHOLE,
            recursiveFileLookup=True,
        )
        return df.selectExpr("*", "_metadata.file_path AS url")


def stream_new_files(
    spark: SparkSession,
    raw_dir: Location,
    entities: Sequence[Entity] = ENTITIES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that emits the ``path`` of each export file once, when it arrives."""
    reader = spark.readStream.format("binaryFile").options(
        **_build_file_filter_options(entities), maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return reader.schema(binary_file_schema).load(str(raw_dir)).select("path")


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Return one row of metadata for each file with at least one non-empty line."""
    annotated_df = lines_df.selectExpr(
        "_metadata.file_path AS url",
        "_metadata.file_size AS size",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{csv_lines.WITHOUT_LINE_END} AS line",
        r"endswith(value, '\r') AS crlf",
    )
    is_record = csv_text.is_whole_record(
        annotated_df.line
    ) & ~annotated_df.line.contains("\r")
    return (
        annotated_df.filter("line <> ''")
        .groupBy("url", "size")
        .agg(
            expr(r"substring_index(min_by(line, place), '\r', 1) AS first_line"),
            expr("min_by(crlf, place) AS crlf"),
            # Including collect_set makes Spark use hash aggregation instead of sorting the lines by file.
            array_min(collect_set(is_record)).alias("line_per_record"),
        )
    )


def _build_file_filter_options(entities: Sequence[Entity]) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"{{{','.join(entity.name for entity in entities)}}}.csv",
    }


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _parse_header(line: str) -> tuple[str, ...]:
    try:
        return tuple(next(csv.reader([line], strict=True)))
    except csv.Error:
        return ()


def read_uploads(spark: SparkSession, landing_dir: Location) -> DataFrame:
    """Read each file under a directory as one row of ``file_path`` and ``content``. Intended for small files."""
    if not Folder(spark, landing_dir).exists():
        return literal_frame(spark, [], "file_path string, content string")
    files_df = spark.read.text(
        str(landing_dir), wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS file_path", "value AS content")


def write_batches(feed_df: DataFrame, entity: Entity, raw_dir: Location) -> None:
    """Export a feed as CSV batches, partitioned by its ``batch_date`` column.

    Large partitions are split into several files; those after the first go to ``batch_date=DATE/part-N/``.
    """
    folder = Folder(feed_df.sparkSession, raw_dir)
    staging_dir = f"_export-{uuid4().hex}"
    partitioned_df = repartition_for_write(
        feed_df.select(*entity.fields, "batch_date"), "batch_date"
    )
    writer = partitioned_df.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    )
    writer.partitionBy("batch_date").csv(f"{folder.path}/{staging_dir}")
    renames = {
        f"{staging_dir}/{date_dir}/{part_file}": (
            f"{date_dir}/part-{i}/{entity.name}.csv"
            if i
            else f"{date_dir}/{entity.name}.csv"
        )
        for date_dir in folder.children(staging_dir)
        for i, part_file in enumerate(folder.children(f"{staging_dir}/{date_dir}"))
    }
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(folder.move, renames, renames.values()))


def extract_entity(path_col: str) -> Column:
    """Extract the entity name from a file path, or null unless the file is named exactly ``ENTITY.csv``."""
    entity_pattern = "|".join(entity.name for entity in ENTITIES)
    return nullif(
        regexp_extract(path_col, rf"(?:\A|/)({entity_pattern})\.csv\z", 1), lit("")
    )


def extract_batch_date(path_col: str) -> Column:
    """Extract the date from a path's innermost ``batch_date=DATE`` directory, or null if there is none."""
    return expr(
        f"try_cast(substring_index(substring_index({path_col}, 'batch_date=', -1), '/', 1) AS date)"
    )
