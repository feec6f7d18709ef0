"""Raw dump lines: strict JSON checks before any parsing, so that bad lines are set aside instead of read by halves.

Each line is parsed once, as the first element of an array whose second one is the line's own hash. That keeps the
parser from stopping after the first of several objects: only a line with exactly one JSON value gives this array.
The value's fields then have to be of the declared types; text in place of a number isn't converted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_JSON_TYPES = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Within this, objects that repeat a key are parsed (the last value counts) instead of failing."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def _field(name: str) -> str:
    return f"variant_get(parsed, '$[0].{name}')"


def _type_of(name: str) -> Column:
    """The JSON type of a field; NULL if it is absent, VOID if it is null."""
    return F.expr(f"schema_of_variant({_field(name)})")


def _whole_number(name: str) -> Column:
    """A field written as a whole number, in quotes or not; NULL for anything else."""
    text = f"{_field(name)}::string"
    is_whole = (_type_of(name) == "BIGINT") | ((_type_of(name) == "STRING") & F.expr(text).rlike(r"^-?[0-9]+$"))
    return F.when(is_whole, F.expr(f"try_cast({text} as bigint)"))


def parse_lines(lines: DataFrame, fields: dict[str, str], line: str = "line", required: str = "id", whole: str = "created_utc",
                unchecked: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` without blank ones, with a column for each of the ``fields`` (name: SQL type) and ``good``.

    A good line is one JSON object in which ``required`` is text, ``whole`` is a whole number, in quotes or not, and every other
    field is absent, null or of its type. Of a bad line all fields are NULL. ``unchecked`` names further whole numbers that are NULL where
    they are anything else, which makes no line bad. Run what reads the result within ``repeated_keys_allowed``.
    """
    own = F.xxhash64(line)
    parsed = (lines.where(~F.col(line).rlike(r"^\s*$"))
              .withColumn("parsed", F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(","), own, F.lit("]")))))
    single = (F.expr("try_variant_get(parsed, '$[1]', 'bigint')") == own) & F.expr("schema_of_variant(variant_get(parsed, '$[0]'))").startswith("OBJECT<")
    number = _whole_number(whole)
    good = single & (_type_of(required) == "STRING") & number.isNotNull()
    for name, kind in fields.items():
        if name not in (required, whole):
            good &= F.coalesce(_type_of(name), F.lit("VOID")).isin("VOID", _JSON_TYPES[kind])
    parsed = parsed.withColumn("good", F.coalesce(good, F.lit(False)))
    values = {name: number if name == whole else F.expr(f"try_variant_get(parsed, '$[0].{name}', '{kind}')") for name, kind in fields.items()}
    values |= {name: _whole_number(name) for name in unchecked}
    return parsed.select(*lines.columns, "good", *[F.when(F.col("good"), value).alias(name) for name, value in values.items()])


_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


# Digits aren't converted, as numbers of any length count.
_DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_no_number)


def fields_of(line: str | None) -> set[tuple[str, str]]:
    """(path, JSON type) of every value in a line that holds one JSON object; none for other lines.

    Lines nested more deeply than Python's parser goes count as other lines.
    """
    try:
        root = _DECODER.decode((line or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", root)] if isinstance(root, dict) else []
    while waiting:
        path, value = waiting.pop()
        inner = [(f"{path}{key}", v) for key, v in value.items()] if isinstance(value, dict) else [(path, v) for v in value]
        for name, v in inner:
            found.add((name, _KINDS[type(v)]))
            if v and isinstance(v, dict):
                waiting.append((f"{name}.", v))
            elif v and isinstance(v, list):
                waiting.append((f"{name}[]", v))
    return found


def field_types(lines: DataFrame) -> DataFrame:
    """(field, json_type, n_lines, n_files, first_file, last_file) over all lines that hold one JSON object.

    Tasks count within each batch of lines, so a field that every line has moves as one row for each batch and file.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((file, *found) for file, line in zip(*(column.to_pylist() for column in batch.columns)) for found in fields_of(line))
            readable = [(file, field.encode("utf-8", "replace").decode(), kind, n) for (file, field, kind), n in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*readable) if readable else [[]] * 4, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["dump_file", "field", "json_type", "n"])

    counted = lines.select("dump_file", "line").mapInArrow(count, "dump_file string, field string, json_type string, n long")
    by_file = counted.groupBy("field", "json_type", "dump_file").agg(F.sum("n").alias("n"))
    return by_file.groupBy("field", "json_type").agg(F.sum("n").alias("n_lines"), F.count("dump_file").alias("n_files"),
                                                     F.min("dump_file").alias("first_file"), F.max("dump_file").alias("last_file"))
