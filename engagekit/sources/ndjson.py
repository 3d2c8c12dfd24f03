"""NDJSON log lines: envelopes, payload decoding and line classification.

A log line is an envelope ``{"timestamp": <int>, "payload": <JSON text or
object>, ...}``.  Both levels are parsed with ``from_json`` against declared
schemas (no inference); fields are read as variants, which keep the type that
each value has in the text.

Every line gets a ``status``:

* ``blank`` - empty or white space only; ignored.
* ``dropped`` - an object whose payload is missing, null, ``{}`` or without
  ``e``, whatever else it holds; not an error.
* ``rejected`` - not exactly one JSON object (cut-off lines included), timestamp
  missing, null or not a JSON integer, payload text that is not one JSON object,
  or a payload field of the wrong type (``t`` not an integer; ``e``, ``id``,
  ``u``, ``yr`` not strings).
* ``accepted`` - decodes into an activity row.

``fatal`` marks the rejects that condemn their whole segment in strict mode:
all of them except a missing or null timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.schemas import ENVELOPE_DDL, PAYLOAD_DDL

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
PARTITIONS_CONF = "spark.engagekit.parse.partitions"
LINE_BATCH_BYTES = 4 << 20  # text of the lines that a worker holds at once


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for null.

    Spark's reader stops at the end of the first value.  Inside an array that is closed
    after the text, anything that follows the value shows as a wrong last element.
    """
    closed = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", _STRICT)
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(closed) == 2) & (F.get(closed, 1) == "end"), F.lit(False))


def _kind(value: Column) -> Column:
    """Type name of a JSON value; null if it is missing or null."""
    kind = F.schema_of_variant(value)
    return F.when(kind != "VOID", kind)


def _number_in_text(value: Column) -> Column:
    """The integer that a JSON string of digits spells; null if it is none or needs over 64 bits."""
    text = F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def parse_lines(lines: DataFrame, partitions: int | None = None, mend_numbers: bool = False) -> DataFrame:
    """Classify raw lines ``(source_file, line_no, line)``.

    Adds ``status``, ``fatal``, the envelope fields ``timestamp``, ``payload`` and ``client``
    and the decoded activity columns.  ``partitions`` spreads lines that arrive in few
    large files over that many tasks first; the default is the session's
    ``spark.engagekit.parse.partitions``, and without either there is no shuffle.

    With ``mend_numbers``, mistyped numbers are no reason to reject a line: digits in a string
    count as the integer they spell, and any other metric that is no integer becomes null.
    ``repaired`` then names what was mended: timestamp, metric_value, both, or null for nothing.
    """
    partitions = partitions or int(lines.sparkSession.conf.get(PARTITIONS_CONF, "0"))
    if partitions:
        lines = lines.repartition(partitions)
    line = F.col("line")
    staged = lines.withColumns({"_object": is_json_object(line), "_env": F.from_json(line, ENVELOPE_DDL, _STRICT)})
    staged = staged.withColumn("_payload", F.when(F.col("_object"), F.col("_env.payload")))
    text = F.col("_payload")
    staged = staged.withColumns({"_valid": is_json_object(text), "_p": F.from_json(text, PAYLOAD_DDL, _STRICT)})
    blank = line.isNull() | line.rlike(r"^\s*$")
    is_object, valid = F.col("_object"), F.col("_valid")
    ts_kind = _kind(F.col("_env.timestamp"))
    wrong_metric = F.coalesce(_kind(F.col("_p.t")) != "BIGINT", F.lit(False))
    wrong_type = F.lit(False) if mend_numbers else wrong_metric
    for name in ("e", "id", "u", "yr"):
        wrong_type |= F.coalesce(_kind(F.col(f"_p.{name}")) != "STRING", F.lit(False))
    no_type = is_object & (text.isNull() | (valid & _kind(F.col("_p.e")).isNull()))
    p_bad = text.isNotNull() & (~valid | wrong_type)
    ts_bad = F.coalesce(ts_kind != "BIGINT", F.lit(False))
    mended_time = _number_in_text(F.col("_env.timestamp"))
    if mend_numbers:
        ts_bad &= mended_time.isNull()
    fatal = ~blank & ~no_type & (~is_object | ts_bad | p_bad)
    status = (F.when(blank, "blank").when(no_type, "dropped")
              .when(fatal | ts_kind.isNull(), "rejected").otherwise("accepted"))

    def value(field: str, kind: str, as_type: str) -> Column:
        given = F.col(field)
        return F.when(_kind(given) == kind, F.try_variant_get(given, "$", as_type))

    def number(field: str) -> Column:
        as_given = value(field, "BIGINT", "long")
        return F.coalesce(as_given, _number_in_text(F.col(field))) if mend_numbers else as_given

    repaired = (F.when(mended_time.isNotNull(), F.when(wrong_metric, "both").otherwise("timestamp"))
                .when(wrong_metric, "metric_value"))
    parsed = staged.select(
        "source_file", "line_no", "line", status.alias("status"), fatal.alias("fatal"), is_object.alias("is_object"),
        F.when(is_object, number("_env.timestamp")).alias("timestamp"), text.alias("payload"),
        F.when(is_object, value("_env.client", "STRING", "string")).alias("client"),
        value("_p.e", "STRING", "string").alias("event_type"), value("_p.id", "STRING", "string").alias("target_id"),
        number("_p.t").alias("metric_value"), value("_p.u", "STRING", "string").alias("user_id"),
        value("_p.yr", "STRING", "string").alias("college_year"), *([repaired.alias("repaired")] if mend_numbers else []))
    # A generator is a barrier the optimizer does not push filters through, so
    # a later filter on the status reads the parsed values instead of parsing
    # each line again for every reference.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def activity_rows(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The accepted lines of ``parse_lines`` as activity rows."""
    acc = parsed.where(F.col("status") == "accepted")
    return acc.select(F.col("timestamp").alias("server_timestamp"), "event_type", "target_id",
                      "metric_value", "user_id", "college_year", "source_file",
                      F.col("line_no").alias("seq"), *extra)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The rejected lines of ``parse_lines``, verbatim with their origin."""
    return parsed.where(F.col("status") == "rejected").select("source_file", "line_no", "line")


def envelopes(parsed: DataFrame) -> DataFrame:
    """Typed envelopes of the lines that are JSON objects, payload undecoded."""
    return parsed.where(F.col("is_object")).select("source_file", "line_no", "timestamp", "payload", "client")


def without_condemned_segments(parsed: DataFrame) -> DataFrame:
    """Strict mode: drop every line of a segment holding a fatal line.

    The condemned segment names are a small aggregate (one row per bad
    segment), removed with an anti-join that Spark broadcasts when small.
    """
    bad = parsed.where(F.col("fatal")).select("source_file").distinct()
    return parsed.join(bad, "source_file", "left_anti")


def _line_reader(batch_bytes: int):
    """Reader of objects (source_file, content) that gives their numbered lines in batches of about ``batch_bytes``.

    Everything it needs is defined inside it, so it is shipped to the
    workers by value and runs wherever they start.  An object that is not
    gzip, or is empty, gives no lines; a truncated gzip object gives the
    lines before the damage.  Objects are unpacked piece by piece, so a worker's
    memory does not grow with the length of an object.
    """
    step = 1 << 16

    def read(batches):
        import zlib

        import pyarrow as pa

        def unpacked(data):
            """Pieces of a gzip object, each with whether a member ends with it."""
            at, member = 0, zlib.decompressobj(wbits=31)
            while at < len(data):
                piece = member.decompress(data[at:at + step])
                at = min(at + step, len(data)) - len(member.unused_data)
                yield piece, member.eof
                if member.eof:
                    member = zlib.decompressobj(wbits=31)

        def intact(data):
            """Unpacked bytes before the first damaged member."""
            size = whole = 0
            try:
                for piece, ended in unpacked(data):
                    size += len(piece)
                    whole = size if ended else whole
            except zlib.error:
                return whole
            return size

        def pieces(data, name):
            if not name.endswith(".gz"):
                yield from (bytes(data[at:at + step]) for at in range(0, len(data), step))
                return
            left = intact(data)
            for piece, _ in unpacked(data) if left else ():
                yield piece[:left]
                left -= len(piece)
                if left <= 0:
                    return

        def lines(data, name):
            begun = []  # pieces of a line that has not ended
            for piece in pieces(data, name):
                first, *more = piece.split(b"\n")
                begun.append(first)
                if more:
                    yield b"".join(begun)
                    yield from more[:-1]
                    begun = more[-1:]
            last = b"".join(begun)
            if last:
                yield last

        def numbered(name, numbers, texts):
            return pa.RecordBatch.from_arrays([pa.array([name] * len(texts), pa.string()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())],
                                              names=["source_file", "line_no", "line"])

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                if not content.is_valid:
                    continue
                name, numbers, texts, size = name.as_py(), [], [], 0
                for number, line in enumerate(lines(memoryview(content.as_buffer()), name), 1):
                    numbers.append(number)
                    texts.append(line.decode("utf-8", errors="replace").removesuffix("\r"))
                    size += len(line) + 64
                    if size >= batch_bytes:
                        yield numbered(name, numbers, texts)
                        numbers, texts, size = [], [], 0
                if texts:
                    yield numbered(name, numbers, texts)

    return read


def lines_from_objects(objects: DataFrame, batch_bytes: int = LINE_BATCH_BYTES) -> DataFrame:
    """Numbered lines of objects read by the binary-file source
    (``path``, ``content``), one row per line.

    Each object is one row, unpacked by a small helper (gzip, UTF-8 and line
    ends only) that numbers its lines, so line numbers are exact and no shuffle is needed.
    """
    named = objects.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")
    return named.mapInArrow(_line_reader(batch_bytes), "source_file string, line_no long, line string")


def read_segment_lines(spark: SparkSession, path: str, glob: str = "segment_*.gz") -> DataFrame:
    """Lines of the NDJSON objects under ``path`` (any Hadoop path) whose
    names match ``glob``, one row per line with its 1-based number."""
    objects = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return lines_from_objects(objects.select("path", "content"))
