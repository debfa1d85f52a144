"""Read experiment archives: folders of pretty-printed JSON files passed from one stage to the next.

Each file is a row with inline ``content``. Files too large to inline have an ``address`` and a ``length`` instead.
``parse_files`` converts both kinds into bounded-size rows, which the downstream functions consume.
"""

import itertools
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evalframe.functions.json_walk import (
    Cursor,
    IntegerLiteral,
    as_count,
    as_integer,
    as_number,
    as_object,
    as_score,
    as_text,
)
from evalframe.functions.text import TEXT_LIST, empty_if_null, to_text
from evalframe.operators.joins import join_skewed_groups
from evalframe.settings import BASE, POST
from evalframe.sources.folders import qualify_path
from evalframe.sources.json_pieces import CHUNK_BYTES, split_files, piece_text
from evalframe.sources.scratch import materialise

# Default archive file names.
ANSWERS_FILE = "baseline_answers.json"
BASE_SUMMARY_FILE = "baseline_scores.json"
POST_SUMMARY_FILE = "post_eval_scores.json"
ADAPTER_FILE = "adapter_config.json"

# File schemas. Baseline and post-tuning summaries share a schema; the latter populate fewer fields.
ANSWER_TEXT_FIELDS = ("question", "expected_answer", "generated_answer")
SUMMARY_FIELDS = {
    "model": "string",
    "dataset": "string",
    "judge": "string",
    "n_samples": "bigint",
    "n_failed": "bigint",
    "threshold": "double",
}
METRIC_FIELDS = {"avg_score": "double", "pass_rate": "double", "n": "bigint"}

_DOCUMENT_FIELDS = {**SUMMARY_FIELDS, "system_prompt": "string", "base_model": "string"}
_TYPE_CONVERTERS = {"string": as_text, "bigint": as_count, "double": as_number}
_CASES_FIELD = "per_case"
_KNOWN_FIELDS = {*_DOCUMENT_FIELDS, "metrics", _CASES_FIELD}
_FILE_KEY = ["archive_id", "file_name"]
_BATCH_ROWS = 128


class FileNames(NamedTuple):
    """The file names used in an archive."""

    answers: str = ANSWERS_FILE
    base_summary: str = BASE_SUMMARY_FILE
    post_summary: str = POST_SUMMARY_FILE
    adapter: str = ADAPTER_FILE


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


_PARTS_SCHEMA = f"""
    archive_id bigint, file_name string, part string, position bigint,
    document struct<{_to_ddl(_DOCUMENT_FIELDS)}, n_answers bigint,
                    metrics array<struct<metric string, {_to_ddl(METRIC_FIELDS)}, n_is_integer boolean>>>,
    answer struct<{_to_ddl(dict.fromkeys(ANSWER_TEXT_FIELDS, "string"))}, context string, context_list array<string>>,
    entry struct<idx bigint, scores array<struct<metric string, score double>>>,
    start bigint, names array<string>, n_items bigint
"""


def read_archive_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<archive_id>/<name>.json`` files as an ``archive_files`` table, one row per file."""
    files = _read_json_files(spark, folder).where(F.col("archive_id").isNotNull())
    return files.select("archive_id", "file_name", F.col("content").cast("string"))


def stray_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each JSON file that ``read_archive_folders`` skips for lacking a valid archive id."""
    return (
        _read_json_files(spark, folder)
        .where(F.col("archive_id").isNull())
        .select("path")
    )


def locate_files(
    spark: SparkSession, folder: str, max_inline_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like ``read_archive_folders``, but reference files over ``max_inline_bytes`` by address to support any size."""
    files = _read_json_files(spark, folder).where(F.col("archive_id").isNotNull())
    small_files = files.where(F.col("length") <= max_inline_bytes).select(
        *_FILE_KEY, F.col("content").cast("string")
    )
    large_files = files.where(F.col("length") > max_inline_bytes).select(
        *_FILE_KEY, "address", "length"
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def resolve_archive_files(
    spark: SparkSession, source: DataFrame | str, max_inline_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Resolve a table or folder to its archive files, plus a ``stray_files`` report if the source is a folder."""
    if isinstance(source, str):
        return locate_files(spark, source, max_inline_bytes), {
            "stray_files": stray_files(spark, source)
        }
    return source, {}


def extract_archive_id(spark: SparkSession, folder: str, path_col: str) -> Column:
    """Extract the id from ``<folder>/<archive_id>/<name>`` paths; null for any other path under the folder."""
    segments = F.split(F.regexp_replace(path_col, ":/+", ":/"), "/")
    parent = F.element_at(segments, -2)
    archive_id = parent.try_cast("bigint")
    depth = len(list(filter(None, qualify_path(spark, folder).split("/"))))
    return F.when(
        (archive_id.cast("string") == parent) & (F.size(segments) == depth + 2),
        archive_id,
    )


def _read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    key_columns = {
        "archive_id": extract_archive_id(spark, folder, "path"),
        "file_name": F.substring_index("path", "/", -1),
    }
    return files.withColumns({**key_columns, "address": F.col("_metadata.file_path")})


def has_content(files: DataFrame) -> Column:
    return F.coalesce(*_content_columns(files)).isNotNull()


def without_content(files: DataFrame, condition: Column) -> DataFrame:
    """Null out the content and address of files matching ``condition`` so that they aren't parsed."""
    return files.withColumns(
        {name: F.when(~condition, F.col(name)) for name in _content_columns(files)}
    )


def _content_columns(files: DataFrame) -> list[str]:
    return [name for name in ("content", "address") if name in files.columns]


def normalise_file_names(files: DataFrame, names: FileNames) -> DataFrame:
    """Map the configured file names to the defaults. Any other name becomes empty, even if it matches a default."""
    renamed = [
        F.when(F.col("file_name") == configured, default)
        for configured, default in zip(names, FileNames())
    ]
    return files.withColumn("file_name", F.coalesce(*renamed, F.lit("")))


def parse_files(
    files: DataFrame, cases_of: Collection[str] = (), chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse each file into rows, where ``part`` names the column that the row populates.

    - One 'document' with the file's settings and metrics; null if the file is unreadable. An answer file must be
      exactly one JSON array, and any other file exactly one JSON object.
    - If the file is readable and its name is in ``cases_of``: an 'answer' for each element of an answer file, or
      an 'entry' for each item of ``per_case`` that has an integer ``idx``, both with their ``position``.

    There is no limit on file size, string length or nesting depth. A file with an ``address`` is parsed in
    parallel, in chunks of about ``chunk_bytes``, and produces the same rows as it would inline.
    """
    has_address = (
        F.col("address").isNotNull() if "address" in files.columns else F.lit(False)
    )
    inline_files = files.where(~has_address).select(
        *_FILE_KEY, F.col("content").cast("binary")
    )
    parts = _parse(
        inline_files, lambda file: (file["content"] or b"").decode(), cases_of
    ).drop("start", "names", "n_items")
    if "address" not in files.columns or files.where(has_address).isEmpty():
        return parts
    array_field = F.when(F.col("file_name") != ANSWERS_FILE, _CASES_FIELD).alias(
        "member"
    )
    chunks = split_files(
        files.where(has_address).select(*_FILE_KEY, "address", "length", array_field),
        chunk_bytes,
    )
    merged_parts = _merge_chunks(materialise(_parse(chunks, piece_text, cases_of)))
    return parts.union(merged_parts.select(*parts.columns))


def _parse(
    files: DataFrame, get_text: Callable[[dict], str], cases_of: Collection[str]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = []
            for row_index in range(len(batch)):
                [file] = batch.slice(row_index, 1).to_pylist()
                key_fields = {name: file.get(name) for name in (*_FILE_KEY, "start")}
                reader = _FileReader(key_fields, schema, file["file_name"] in cases_of)
                try:
                    document = reader.read(Cursor(get_text(file)))
                except ValueError:
                    document, reader.cases = None, []
                parsed = {
                    "document": document,
                    "names": reader.names,
                    "n_items": reader.n_items,
                }
                documents.append({**key_fields, "part": "document", **parsed})
                yield from reader.cases
            yield pa.RecordBatch.from_pylist(documents, schema)

    return files.mapInArrow(parse_partition, _PARTS_SCHEMA)


def _merge_chunks(parts: DataFrame) -> DataFrame:
    """Merge per-chunk parts into per-file parts. A file is readable if all its chunks are."""
    chunks = _filter_by_part(parts, "document")
    file_window = Window.partitionBy(*_FILE_KEY)
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_case_array = F.array_contains("names", _CASES_FIELD)
    is_answer_file = F.col("file_name") == ANSWERS_FILE
    # A chunk's leading items belong to the last field opened before it. For duplicate keys, the last one is used.
    continued_field = F.last(
        F.try_element_at("names", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    in_last_array = F.col("start") >= F.max(
        F.when(starts_case_array, F.col("start"))
    ).over(file_window)
    has_cases = is_answer_file | in_last_array & (
        starts_case_array | (continued_field == _CASES_FIELD)
    )
    # Every chunk except the last ends with a placeholder item.
    n_placeholders = (F.col("start") < F.max("start").over(file_window)).cast("int")
    chunk_stats = chunks.withColumns(
        {
            "readable": F.bool_and(F.col("document").isNotNull()).over(file_window),
            "n_items": F.when(has_cases, F.col("n_items") - n_placeholders),
        }
    ).withColumn(
        "offset", F.coalesce(F.sum("n_items").over(preceding_window), F.lit(0))
    )

    def merge_field(name: str) -> Column:
        if name == "n_answers":
            return F.sum(F.when(is_answer_file, F.col("n_items"))).alias(name)
        return F.max_by(
            F.col("document")[name], F.struct(F.array_contains("names", name), "start")
        ).alias(name)

    merged = F.when(
        F.bool_and("readable"),
        F.struct(*map(merge_field, parts.schema["document"].dataType.names)),
    )
    documents = chunk_stats.groupBy(*_FILE_KEY, "part").agg(merged.alias("document"))
    offsets = chunk_stats.where("readable AND n_items IS NOT NULL").select(
        *_FILE_KEY, "start", "n_items", "offset"
    )
    cases = join_skewed_groups(
        parts.where(F.col("part") != "document").drop("n_items"),
        offsets,
        [*_FILE_KEY, "start"],
    )
    cases = cases.where("part = 'entry' OR position < n_items").withColumn(
        "position", F.expr("offset + position")
    )
    return cases.unionByName(documents, allowMissingColumns=True)


class _FileReader:
    """Parses a file or chunk, buffering its ``cases`` as compact Arrow batches until the whole input is validated.

    ``names`` lists the known fields that start in the input, ordered by last occurrence, with '' for unknown fields.
    """

    def __init__(self, file: dict, schema: pa.Schema, keep_cases: bool) -> None:
        self._file = file
        self._schema = schema
        self._keeps_cases = keep_cases
        self.cases: list[pa.RecordBatch] = []
        self.names: list[str] = []
        self.n_items = 0

    def read(self, cursor: Cursor) -> dict:
        is_answer_file = self._file["file_name"] == ANSWERS_FILE
        if cursor.peek() != ("[" if is_answer_file else "{"):
            raise ValueError("the file holds another kind of value")
        if is_answer_file:
            self._read_cases(cursor, "answer", _parse_answer)
        document = (
            {"n_answers": self.n_items}
            if is_answer_file
            else _parse_document(self._read_members(cursor))
        )
        cursor.expect("")
        return document

    def _read_members(self, cursor: Cursor) -> dict:
        members = {}
        for index, name in enumerate(cursor.names()):
            name = name if name in _KNOWN_FIELDS else ""
            # The first key of a chunk that starts mid-file is synthetic.
            if index or not self._file["start"]:
                self.names = [*[other for other in self.names if other != name], name]
            if name == _CASES_FIELD:
                self._read_cases(cursor, "entry", _parse_score_entry)
            else:
                members[name] = cursor.value()
        return members

    def _read_cases(
        self, cursor: Cursor, part: str, parse_case: Callable[[dict], dict | None]
    ) -> None:
        self.cases, self.n_items, elements = (
            [],
            0,
            (cursor.value() for _ in cursor.items()),
        )
        while batch := list(itertools.islice(elements, _BATCH_ROWS)):
            if self._keeps_cases:
                parsed = enumerate(
                    (parse_case(as_object(element)) for element in batch), self.n_items
                )
                rows = [
                    {**self._file, "part": part, "position": index, part: case}
                    for index, case in parsed
                    if case
                ]
                self.cases.append(pa.RecordBatch.from_pylist(rows, self._schema))
            self.n_items += len(batch)


def _convert_fields(members: dict, field_types: dict[str, str]) -> dict:
    return {
        name: _TYPE_CONVERTERS[data_type](members.get(name))
        for name, data_type in field_types.items()
    }


def _parse_document(members: dict) -> dict:
    raw_metrics = {
        as_text(name): as_object(stats)
        for name, stats in as_object(members.get("metrics")).items()
    }
    metrics = [
        {
            "metric": name,
            **_convert_fields(stats, METRIC_FIELDS),
            "n_is_integer": isinstance(stats.get("n"), IntegerLiteral),
        }
        for name, stats in raw_metrics.items()
    ]
    return {**_convert_fields(members, _DOCUMENT_FIELDS), "metrics": metrics}


def _parse_answer(element: dict) -> dict:
    def coerce_to_text(value: object) -> str | None:
        if isinstance(value, list):
            return "\n".join(item.strip() for item in map(as_text, value) if item)
        return as_text(value)

    answer = {name: coerce_to_text(element.get(name)) for name in ANSWER_TEXT_FIELDS}
    context = element.get("context")
    if isinstance(context, list):
        return {**answer, "context_list": [as_text(item) for item in context]}
    return {**answer, "context": as_text(context)}


def _parse_score_entry(item: dict) -> dict | None:
    if (idx := as_integer(item.get("idx"))) is None:
        return None
    parsed_scores = [
        (as_text(name), as_score(value))
        for name, value in as_object(item.get("scores")).items()
    ]
    scores = [(name, score) for name, score in parsed_scores if score is not None]
    return {"idx": idx, "scores": sorted(scores)}


def _filter_by_part(parts: DataFrame, part: str) -> DataFrame:
    return parts.where(F.col("part") == part)


def unreadable_files(parts: DataFrame) -> DataFrame:
    return (
        _filter_by_part(parts, "document")
        .where(F.col("document").isNull())
        .select("archive_id", "file_name")
    )


def file_state(file_name: str) -> Column:
    """Aggregate an archive's parts into the given file's state: 'ok', 'unreadable' or 'missing'."""
    is_document = (F.col("part") == "document") & (F.col("file_name") == file_name)
    is_readable = F.max(F.when(is_document, F.col("document").isNotNull()))
    return (
        F.when(is_readable, "ok").when(~is_readable, "unreadable").otherwise("missing")
    )


def get_handover_states(parts: DataFrame, needs_adapter: bool = True) -> DataFrame:
    """Return whether each archive is ``ready`` for post-tuning evaluation, along with the settings to use."""

    def get_field(file_name: str, name: str) -> Column:
        return F.max(F.when(F.col("file_name") == file_name, F.col("document")[name]))

    states = (
        _filter_by_part(parts, "document")
        .groupBy("archive_id")
        .agg(
            F.coalesce(
                get_field(ADAPTER_FILE, "base_model"),
                get_field(BASE_SUMMARY_FILE, "model"),
            ).alias("model"),
            get_field(BASE_SUMMARY_FILE, "judge").alias("judge"),
            get_field(BASE_SUMMARY_FILE, "system_prompt").alias("system_prompt"),
            file_state(ANSWERS_FILE).alias("answers_state"),
            file_state(BASE_SUMMARY_FILE).alias("scores_state"),
            F.bool_or(F.col("file_name") == ADAPTER_FILE).alias("has_adapter"),
            get_field(ANSWERS_FILE, "n_answers").alias("n_answers"),
        )
    )
    is_readable = F.expr("answers_state = 'ok' AND scores_state = 'ok'")
    return states.withColumn(
        "ready", is_readable & F.col("has_adapter") if needs_adapter else is_readable
    )


def extract_raw_answers(parts: DataFrame) -> DataFrame:
    """Return one indexed case per answer file element, preserving nulls and the context's type (string or list)."""
    return _filter_by_part(parts, "answer").select(
        "archive_id", F.col("position").alias("idx"), "answer.*"
    )


def extract_answer_cases(parts: DataFrame) -> DataFrame:
    """Return the cases from ``extract_raw_answers`` with every answer field converted to text."""
    context = F.coalesce("context", to_text("context_list", TEXT_LIST)).alias("context")
    text_columns = [empty_if_null(name).alias(name) for name in ANSWER_TEXT_FIELDS]
    return extract_raw_answers(parts).select(
        "archive_id", "idx", *text_columns, context
    )


def case_scores(parts: DataFrame) -> DataFrame:
    """Return each baseline summary's ``scores``, sorted by metric, keeping the first entry for each ``idx``."""
    entries = _filter_by_part(parts, "entry").where(
        F.col("file_name") == BASE_SUMMARY_FILE
    )
    return entries.groupBy("archive_id", "entry.idx").agg(
        F.min_by("entry.scores", "position").alias("scores")
    )


def extract_summary_metrics(parts: DataFrame) -> DataFrame:
    """Return one row per metric of each baseline or post-tuning summary.

    Missing fields are null, as are numeric fields with non-numeric values. ``n_is_integer`` indicates whether
    ``n`` was written as an integer literal.
    """
    summaries = _filter_by_part(parts, "document").where(
        F.col("file_name").isin(BASE_SUMMARY_FILE, POST_SUMMARY_FILE)
    )
    stage = (
        F.when(F.col("file_name") == BASE_SUMMARY_FILE, BASE)
        .otherwise(POST)
        .alias("stage")
    )
    exploded = summaries.select(
        "archive_id", stage, "document.*", F.inline("document.metrics")
    )
    return exploded.select(
        "archive_id", "stage", "metric", *SUMMARY_FIELDS, *METRIC_FIELDS, "n_is_integer"
    )
