"""Raw comma-separated export files, read from their lines.

An export file arrives as lines ``(file_name, line_no, line)``. A quoted field
may hold commas, doubled quotes and newlines, so one record can span lines.
A quote opens a field only as its first character; elsewhere in an unquoted
field it is plain text. Whether a line ends inside a quoted field depends on
whether it began inside one, so each line is read both ways, and the answers
are chained: a line starts a record when the line before it ended outside.

The chain is computed in fixed-size chunks of lines: a window within each
chunk, plus a window over one row per chunk. No file is ever sorted
or held whole in one task, however large it is; only the lines of a single
multi-line record are gathered together.

Fields are then bound by position, not by header name, with Spark's own CSV
field parser (``from_csv``). Records that cannot be requests are kept aside
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.functions.numbers import decimal_number, whole_number
from requestlens.session import checkpoint_root

# Lines per chunk.
CHUNK_LINES = 8192

HEADER_FIELDS = 29
MIN_FIELDS = 27

# Field positions (0-based, in header order) bound to request columns.
FIELD_POSITIONS = [
    ("unique_key", 0),
    ("created_date", 1),
    ("closed_date", 2),
    ("agency", 3),
    ("agency_name", 4),
    ("complaint_type", 5),
    ("descriptor", 6),
    ("location_type", 7),
    ("incident_zip", 8),
    ("incident_address", 9),
    ("city", 16),
    ("status", 19),
    ("due_date", 20),
    ("resolution_description", 21),
    ("resolution_action_updated_date", 22),
    ("community_board", 23),
    ("borough", 24),
    ("x_coordinate", 25),
    ("y_coordinate", 26),
    ("latitude", 27),
    ("longitude", 28),
]

REQUEST_COLUMNS = ["file_name", "line_no"] + [name for name, _ in FIELD_POSITIONS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "record"]

_FIELDS_SCHEMA = ", ".join(f"f{i} string" for i in range(HEADER_FIELDS))
_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}
# The inside of a quoted field up to its closing quote or the end of the text. All
# repeats are possessive, so that a match runs in one pass whatever the length.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
# Whole fields, each with the comma after it.
_FIELDS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+'
_OPEN_FROM_OUTSIDE = rf'\A{_FIELDS}"{_INSIDE}\z'
_OPEN_FROM_INSIDE = rf'\A{_INSIDE}(?:\z|"[^,]*+,{_FIELDS}"{_INSIDE}\z)'
_QUOTED_FIELD = rf'(\A|,)"{_INSIDE}(?:"|\z)'


def _inside_before(order, entered: F.Column) -> F.Column:
    """Whether a row begins inside a quoted field, if the first row of its window begins ``entered``.

    Each row says how it ends: ``ends_out`` if it began outside, ``ends_in`` if
    it began inside (1 for inside). A row that ends the same either way settles
    the state; after it, only rows that turn the state around matter.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum("turns").over(before), F.lit(0))
    settled = F.max("settled").over(before)
    return F.when(settled.isNull(), (entered + turns) % 2).otherwise(
        (settled["state"] + turns - settled["turns"]) % 2
    )


def _with_chain(rows: DataFrame, order, place: str) -> DataFrame:
    """Add what ``_inside_before`` needs: turns, and the state and turns at rows that settle it."""
    turns = F.when((F.col("ends_out") == 1) & (F.col("ends_in") == 0), 1).otherwise(0)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("turns", turns).withColumn("turned", F.sum("turns").over(upto))
    return rows.withColumn(
        "settled",
        F.when(
            F.col("ends_out") == F.col("ends_in"),
            F.struct(F.col(place), F.col("ends_out").alias("state"), F.col("turned").alias("turns")),
        ),
    )


def _chunk_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Lines clustered by ``(file_name, chunk)``, each with its state for both ways into the chunk.

    This is the only shuffle of the lines. ``in_if_out`` says whether the line
    begins inside a quoted field if the chunk is entered outside one, and
    ``in_if_in`` if it is entered inside; ``start_if_out`` and ``start_if_in``
    are the last record starts up to the line.
    """
    keyed = lines.withColumn("chunk", F.floor((F.col("line_no") - 1) / chunk_lines).cast("long"))
    keyed = (
        keyed.withColumn("ends_out", F.col("line").rlike(_OPEN_FROM_OUTSIDE).cast("int"))
        .withColumn("ends_in", F.col("line").rlike(_OPEN_FROM_INSIDE).cast("int"))
        .repartition("file_name", "chunk")
    )
    order = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    keyed = _with_chain(keyed, order, "line_no")
    keyed = keyed.withColumn("in_if_out", _inside_before(order, F.lit(0))).withColumn(
        "in_if_in", _inside_before(order, F.lit(1))
    )
    return keyed.withColumn(
        "start_if_out", F.max(F.when(F.col("in_if_out") == 0, F.col("line_no"))).over(upto)
    ).withColumn("start_if_in", F.max(F.when(F.col("in_if_in") == 0, F.col("line_no"))).over(upto))


def _chunk_entries(chunked: DataFrame) -> DataFrame:
    """Per chunk: whether it is entered inside a quoted field, the record start carried
    into it, the file's header line and the last record start inside it.

    Computed over one row per chunk, with a window per file in chunk order.
    """

    def end(state: str) -> F.Column:
        begins = F.max_by(F.col(state), F.col("line_no"))
        last_out, last_in = (F.max_by(F.col(c), F.col("line_no")) for c in ("ends_out", "ends_in"))
        return F.when(begins == 0, last_out).otherwise(last_in)

    per_chunk = chunked.groupBy("file_name", "chunk").agg(
        end("in_if_out").alias("ends_out"),
        end("in_if_in").alias("ends_in"),
        F.max("start_if_out").alias("last_if_out"),
        F.max("start_if_in").alias("last_if_in"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
    )
    order = Window.partitionBy("file_name").orderBy("chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = _with_chain(per_chunk, order, "chunk").withColumn("entered", _inside_before(order, F.lit(0)))
    entry = entry.withColumn(
        "chunk_last_start",
        F.when(F.col("entered") == 0, F.col("last_if_out")).otherwise(F.col("last_if_in")),
    )
    return entry.select(
        "file_name",
        "chunk",
        "entered",
        "chunk_last_start",
        F.max("chunk_last_start").over(before).alias("carried_start"),
        F.max("header_line").over(whole).alias("header"),
    )


def record_starts(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines with ``starts`` and ``record_line``, the first line of their record.

    A line starts a record when it begins outside quoted fields. The
    chunked lines are checkpointed once to the shared checkpoint folder: the
    per-chunk table and the record assembly both read them, so the source is
    scanned and shuffled once, and the checkpoint keeps the ``(file_name,
    chunk)`` clustering for the steps after it.
    """
    checkpoint_root(lines.sparkSession)
    chunked = _chunk_lines(lines, chunk_lines).checkpoint(eager=True)
    entries = _chunk_entries(chunked)
    joined = chunked.join(entries, on=["file_name", "chunk"], how="inner")
    outside = F.col("entered") == 0
    return joined.select(
        "file_name",
        "chunk",
        "line_no",
        "line",
        "header",
        "chunk_last_start",
        (F.when(outside, F.col("in_if_out")).otherwise(F.col("in_if_in")) == 0).alias("starts"),
        F.coalesce(
            F.when(outside, F.col("start_if_out")).otherwise(F.col("start_if_in")),
            F.col("carried_start"),
        ).alias("record_line"),
    )


def _join_lines(pieces: F.Column) -> F.Column:
    return F.array_join(F.transform(F.array_sort(pieces), lambda x: x["line"]), "\n")


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per record: ``file_name``, ``line_no`` of its first line, ``record`` text.

    Lines are grouped by record within their chunk, which needs no further
    shuffle. Only a record that runs past the end of its chunk (at most one
    per chunk) is completed by a join with its tail pieces. Blank lines and
    repeats of the file's header that start a record are skipped, as is the
    header itself.
    """
    marked = record_starts(lines, chunk_lines)
    pieces = marked.groupBy("file_name", "chunk", "record_line").agg(
        _join_lines(F.collect_list(F.struct("line_no", "line"))).alias("text"),
        F.min("line_no").alias("first_line"),
        F.first("header").alias("header"),
        F.first("chunk_last_start").alias("chunk_last_start"),
    )
    heads = pieces.filter(F.col("first_line") == F.col("record_line"))
    tails = pieces.filter(F.col("first_line") != F.col("record_line"))
    tail_text = tails.groupBy("file_name", "record_line").agg(
        _join_lines(F.collect_list(F.struct(F.col("chunk").alias("line_no"), F.col("text").alias("line")))).alias(
            "tail"
        )
    )
    open_end = F.col("record_line") == F.col("chunk_last_start")
    completed = heads.filter(open_end).join(tail_text, on=["file_name", "record_line"], how="left")
    completed = completed.withColumn(
        "text",
        F.when(F.col("tail").isNull(), F.col("text")).otherwise(F.concat_ws("\n", "text", "tail")),
    ).drop("tail")
    records = heads.filter(~open_end).unionByName(completed)
    keep = (
        (F.col("record_line") > 1)
        & (F.col("text") != F.lit(""))
        & (F.col("header").isNull() | (F.col("text") != F.col("header")))
    )
    return records.filter(keep).select(
        "file_name", F.col("record_line").alias("line_no"), F.col("text").alias("record")
    )


def field_count(record: F.Column) -> F.Column:
    """Number of comma-separated fields, ignoring commas inside quoted fields."""
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1))


def judge_records(records: DataFrame) -> DataFrame:
    """Parse each record's fields and mark why it cannot be a request, if so."""
    fields = F.from_csv(F.col("record"), _FIELDS_SCHEMA, _CSV_OPTIONS)
    parsed = records.withColumn("n_fields", field_count(F.col("record"))).withColumn(
        "fields", fields
    )
    key = whole_number(F.col("fields.f0"))
    reason = F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short_record")).when(
        key.isNull(), F.lit("bad_key")
    )
    return parsed.withColumn("unique_key", key).withColumn("reason", reason)


def good_requests(judged: DataFrame) -> DataFrame:
    """Typed request rows of the good records, bound by field position."""
    cols = [F.col("file_name"), F.col("line_no"), F.col("unique_key")]
    for name, pos in FIELD_POSITIONS[1:]:
        value = F.col(f"fields.f{pos}")
        if name in ("latitude", "longitude"):
            cols.append(decimal_number(value).alias(name))
        else:
            cols.append(F.nullif(value, F.lit("")).alias(name))
    return judged.filter(F.col("reason").isNull()).select(*cols)


def quarantined(judged: DataFrame) -> DataFrame:
    """Records that cannot be read as requests, with the reason."""
    return judged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_export_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (good request rows, quarantined records)."""
    judged = judge_records(assemble_records(lines, chunk_lines))
    return good_requests(judged), quarantined(judged)
