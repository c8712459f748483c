"""Landing-zone audit from a manifest of files and their first bytes.

The manifest (path, file_name, size_bytes, modified_at, head) lists every
file, including empty ones and names starting with '_' that Spark's file
sources skip, so every file gets an audit row. Heads are at most a few KiB;
all work is column expressions on the manifest, one row per file.

Bytes are handled through a Latin-1 view (one character per byte, so it is
lossless) for cutting and BOM removal; UTF-8 validity decides the label and
the decoding of the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parse import parse_number
from meterflow.operators.sequence import first_by_name

# Candidate delimiters in tie-break order, with their split patterns.
DELIMITERS = ((";", ";"), (",", ","), ("\t", "\t"), ("|", r"\|"))
BYTE_VIEW = "ISO-8859-1"


def _extension(name: F.Column) -> F.Column:
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def _split_pattern(delim: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for d, pat in reversed(DELIMITERS):
        expr = F.when(delim == d, F.lit(pat)).otherwise(expr)
    return expr


def decoded_heads(manifest: DataFrame) -> DataFrame:
    """Manifest rows with the cut, BOM-free head decoded, its encoding and delimiter."""
    raw = F.decode(F.col("head"), BYTE_VIEW)
    cut = F.when(raw.contains("\n"), F.regexp_extract(raw, r"(?s)^(.*\n)", 1)).otherwise(raw)
    no_bom = F.regexp_replace(cut, "^ï»¿", "")
    h = F.encode(no_bom, BYTE_VIEW)
    valid = F.is_valid_utf8(h.cast("string"))
    text = F.when(valid, F.decode(h, "UTF-8")).otherwise(F.decode(h, BYTE_VIEW))
    first = F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")
    unquoted = F.regexp_replace(first, '"[^"]*"', "")
    counts = [F.size(F.split(unquoted, pat, -1)) for _, pat in DELIMITERS]
    best = F.greatest(*counts)
    delim = F.lit(DELIMITERS[-1][0])
    for (d, _), c in reversed(list(zip(DELIMITERS, counts))):
        delim = F.when(c == best, F.lit(d)).otherwise(delim)
    empty = F.octet_length("head") == 0
    return manifest.select(
        "*",
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        F.when(empty, F.lit(";")).otherwise(delim).alias("delimiter"),
        text.alias("text"),
        first.alias("first_line"),
    )


def _contains(needle: str):
    def test(field: F.Column) -> F.Column:
        return F.lower(field).contains(needle)

    return test


def _fields(line: F.Column, delim: F.Column) -> F.Column:
    """The fields of a line, quotes dropped; a delimiter between two quotes belongs to its field."""
    unpaired = F.regexp_count(line, F.lit('"')) % 2 == 1
    paired = F.when(unpaired, F.regexp_replace(line, r'"(?=[^"]*$)', "")).otherwise(line)
    outside_quotes = F.concat(_split_pattern(delim), F.lit(r'(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    return F.transform(F.split(paired, outside_quotes, -1), lambda f: F.replace(f, F.lit('"'), F.lit("")))


def _header_fields(first: F.Column, delim: F.Column) -> F.Column:
    return F.transform(_fields(first, delim), F.trim)


def landing_audit(manifest: DataFrame) -> DataFrame:
    """One audit row per manifest file."""
    d = decoded_heads(manifest)
    fields = _header_fields(F.col("first_line"), F.col("delimiter"))
    has = {n: F.exists(fields, _contains(n)) for n in ("_time", "_value", "_measurement")}
    empty = F.octet_length("head") == 0
    n_cols = F.when(empty, F.lit(0)).otherwise(
        F.size(F.split(F.regexp_replace("first_line", '"[^"]*"', ""), _split_pattern(F.col("delimiter")), -1))
    )
    k = F.regexp_count(F.decode("head", BYTE_VIEW), F.lit("\n"))
    head_bytes = F.octet_length("head")
    est = F.when(
        k >= 2,
        F.greatest(F.floor(F.col("size_bytes") / (head_bytes / k)) - 1, F.lit(0)),
    )
    return d.select(
        "path",
        "file_name",
        _extension(F.col("file_name")).alias("extension"),
        F.col("size_bytes").cast("bigint"),
        F.round(F.col("size_bytes") / 1024.0, 2).alias("size_kib"),
        (F.col("size_bytes") == 0).alias("is_empty"),
        "encoding",
        "delimiter",
        n_cols.cast("int").alias("n_columns"),
        F.when(empty, F.lit(False)).otherwise(has["_time"]).alias("has_time"),
        F.when(empty, F.lit(False)).otherwise(has["_value"]).alias("has_value"),
        F.when(empty, F.lit(False)).otherwise(has["_measurement"]).alias("has_measurement"),
        F.when(
            ~empty & has["_time"] & has["_value"] & has["_measurement"], F.lit("standard")
        ).otherwise(F.lit("non-standard")).alias("schema_type"),
        est.cast("bigint").alias("est_rows"),
    )


def inventory_summary(manifest: DataFrame) -> DataFrame:
    """Files and bytes per extension and in total (extension null)."""
    ext = _extension(F.col("file_name"))
    shown = F.when(ext == "", F.lit("(no ext)")).otherwise(ext)
    return (
        manifest.select(shown.alias("extension"), "size_bytes", ext.alias("raw_ext"))
        .rollup("extension")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).cast("bigint").alias("n_empty"),
            F.count_if(~F.col("raw_ext").isin("csv", "")).cast("bigint").alias("n_non_csv"),
        )
    )


def largest_files(manifest: DataFrame, k: int = 30) -> DataFrame:
    """The k largest files, ties by path; a global top-k is the point here."""
    w = Window.orderBy(F.desc("size_bytes"), F.col("path").cast("binary"))
    top = manifest.select("path", "file_name", "size_bytes").orderBy(
        F.desc("size_bytes"), F.col("path").cast("binary")
    ).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "path",
        "file_name",
        F.col("size_bytes").cast("bigint"),
        F.round(F.col("size_bytes") / 1048576.0, 4).alias("size_mib"),
    )


def sample_value_range(manifest: DataFrame, n_lines: int = 20) -> DataFrame:
    """Range of numeric values and measurement names in each file's first data lines."""
    d = decoded_heads(manifest)
    fields = _header_fields(F.col("first_line"), F.col("delimiter"))
    value_pos = F.array_position(F.transform(fields, lambda f: F.lower(f).contains("_value")), F.lit(True))
    meas_pos = F.array_position(F.transform(fields, lambda f: F.lower(f).contains("_measurement")), F.lit(True))
    lines = F.split(F.col("text"), "\n", -1)
    # after the header; the last element follows the final newline and is empty
    data = F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0)))
    with_pos = d.filter(value_pos > 0).select(
        "path",
        "delimiter",
        value_pos.alias("vpos"),
        meas_pos.alias("mpos"),
        F.slice(data, 1, n_lines).alias("data"),
    )
    exploded = with_pos.select(
        "path", "delimiter", "vpos", "mpos", F.size("data").alias("n_sample_lines"),
        F.explode_outer("data").alias("line"),
    )
    cells = _fields(F.regexp_replace(F.col("line"), "\r$", ""), F.col("delimiter"))
    cell = lambda pos: F.try_element_at(cells, pos.cast("int"))
    parsed = exploded.select(
        "path",
        "n_sample_lines",
        parse_number(cell(F.col("vpos"))).alias("v"),
        F.when(F.col("mpos") > 0, F.trim(cell(F.col("mpos")))).alias("m"),
    )
    return parsed.groupBy("path", "n_sample_lines").agg(
        F.round(F.min("v"), 4).alias("sample_min"),
        F.round(F.max("v"), 4).alias("sample_max"),
        F.array_sort(F.collect_set(F.when(F.col("m") != "", F.col("m")))).alias("measurements"),
    ).select("path", F.col("n_sample_lines").cast("int"), "sample_min", "sample_max", "measurements")


def format_summary(audit: DataFrame, n_examples: int = 5) -> DataFrame:
    """CSV files counted by schema type, encoding and delimiter."""
    csv = audit.filter(F.col("extension") == "csv")
    long = csv.select(
        "file_name",
        F.explode(
            F.array(
                F.struct(F.lit("schema_type").alias("dimension"), F.col("schema_type").alias("value")),
                F.struct(F.lit("encoding").alias("dimension"), F.col("encoding").alias("value")),
                F.struct(F.lit("delimiter").alias("dimension"), F.col("delimiter").alias("value")),
            )
        ).alias("d"),
    ).select("file_name", "d.dimension", "d.value")
    examples = first_by_name(long.filter(F.col("dimension") == "schema_type"), ["dimension", "value"], "file_name", n_examples)
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))
    return counts.join(examples, ["dimension", "value"], "left").select(
        "dimension", "value", "n_files", F.coalesce("examples", F.array().cast("array<string>")).alias("examples")
    )


def landing_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The status of every file that has landed or whose lines were ingested.

    Files are matched by building and exact name; a landed file outside any
    building's folder matches nothing. ``lines`` are parsed lines with their
    ``file_name`` and ``status``.
    """
    key = ["building_id", "file_name"]
    landed = manifest.groupBy(F.get(F.split("path", "/", -1), 1).alias("building_id"), "file_name").agg(
        F.count(F.lit(1)).alias("n_paths"), F.sum("size_bytes").cast("bigint").alias("size_bytes")
    )
    ingested = lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("status") == "ok").alias("n_valid")
    )
    counts = landed.join(ingested, key, "full").na.fill(0, ["n_paths", "size_bytes", "n_lines", "n_valid"])
    status = (
        F.when(F.col("n_paths") == 0, "file_missing")
        .when(~F.lower("file_name").endswith(".csv"), "not_csv")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("n_lines") == 0, "not_ingested")
        .when(F.col("n_valid") == 0, "unreadable")
        .when(F.col("n_valid") < F.col("n_lines"), "partial")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)
