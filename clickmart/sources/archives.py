"""The landing folder: listing archives, unzipping them, routing members, validating and decoding lines.

A tracker export is a ZIP archive per day (or several), whose key carries ``year=``, ``month=`` and
``day=`` segments. Its members are UTF-8 JSON-lines files; a member's name says which feed it holds.

The landing folder is read as a DataFrame of ``(object_key, size_bytes, last_modified, content)``:
either a table of that shape (``tables.read_archives``) or a folder of objects read with Spark's
``binaryFile`` source (``read_landing_folder``). Dates come from keys alone, so listing and range
selection read no content; the content of the selected archives is then fetched in a second step.

Unzipping is the only step that runs Python: ``mapInArrow`` over the selected archives, one archive at
a time, streaming each member block by block and yielding bounded batches. A ZIP cannot be split, so an
archive is one task's work, but no archive is ever held as a whole list of lines. The unzipped lines
are written once to the load's work folder (``stage_archive_lines``); validation, routing, decoding
and the reports all read that staged copy, which also survives the loss of an executor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.archive_keys import DATED, archive_date_and_status
from clickmart.schemas import FEED_ORDER, FEED_TABLE, RAW_SCHEMAS, feed_columns

# Kinds of rows in the staged unzip output.
LINE = "line"
MEMBER = "member"
NOT_ZIP = "not_zip"

UNZIPPED_SCHEMA = (
    "object_key string, member string, line_number long, line binary, kind string, "
    "line_count long"
)
# Staged rows also carry the member's feed, the partition column of the staged copy.
STAGED_SCHEMA = UNZIPPED_SCHEMA + ", feed string"

# Validation reasons, in the order they are tested.
NOT_UTF8 = "not_utf8"
BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

# Objects whose content is fetched at a time, by a list of keys that the scan can filter on.
KEY_BATCH = 20_000

# Bytes of archives that one unzip task takes; their lines take about seven times as much.
BYTES_PER_TASK = 4_000_000

# A number outside strings, with all that stands between it and the number before.
BARE_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# What stands before a number that is a key's value; few feeds have any.
NUMBER_VALUE = r'"\s*:\s*-?\d'


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A folder of archive objects as (object_key, size_bytes, last_modified, content, location).

    The key is the path below ``root`` and ``location`` the object's full path. ``binaryFile``
    reads an object's bytes only when ``content`` is selected and only for files that pass the
    filters pushed to it on ``path``, so listing and range selection touch no content.
    """
    base = root.rstrip("/") + "/"
    if base.startswith("file:"):
        base = base[len("file:") :]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    plain = F.regexp_replace(F.col("path"), r"^file:", "")
    return files.select(
        F.when(plain.startswith(base), plain.substr(F.lit(len(base) + 1), F.length(plain)))
        .otherwise(plain)
        .alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        "content",
        F.col("path").alias("location"),
    )


def archive_listing(objects: DataFrame) -> DataFrame:
    """Every object with the archive date its key gives, or why it has none."""
    day, status = archive_date_and_status(F.col("object_key"))
    return objects.select(
        "object_key",
        F.when(status == DATED, day).alias("archive_date"),
        status.alias("status"),
        "size_bytes",
    )


def in_date_range(day: Column, start: dt.date | None, end: dt.date | None) -> Column:
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def archives_in_range(
    objects: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Objects whose key date lies in [start, end]; undated keys are never selected."""
    listing = archive_listing(objects)
    return listing.where(
        (F.col("status") == DATED) & in_date_range(F.col("archive_date"), start, end)
    ).select("object_key", "archive_date", "size_bytes")


def selected_content(
    objects: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    batch_size: int = KEY_BATCH,
) -> Iterator[DataFrame]:
    """(object_key, size_bytes, content) of the selected objects in batches, reading no other object's content.

    The selected keys are found from keys alone. Each batch of them is pushed into the scan as an
    ``IN`` list, which lets the file source skip other objects. There is always a first batch, which
    is empty when nothing is selected.
    """
    # A folder source carries each object's full path, which its scan can filter on.
    column = "location" if "location" in objects.columns else "object_key"
    listing = archives_in_range(objects, start, end).select("object_key")
    selected = objects.select("object_key", column).join(listing, "object_key", "left_semi")
    keys = (row[column] for row in selected.select(column).distinct().toLocalIterator())
    batch = list(islice(keys, batch_size))
    while True:
        yield objects.where(F.col(column).isin(batch)).select("object_key", "size_bytes", "content")
        batch = list(islice(keys, batch_size))
        if not batch:
            return


def _explode_archives():
    """The per-partition unzip function; self-contained so that workers need no package import."""

    def explode(batches):
        import io
        import lzma
        import zipfile
        import zlib

        import pyarrow as pa

        # What reading a damaged, encrypted or unsupported archive raises. Anything else, such as a
        # worker short of memory, says nothing about the archive and fails the task.
        unreadable = (
            zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, NotImplementedError, RuntimeError, ValueError
        )

        max_rows, read_bytes = 20_000, 1_000_000
        text, number = pa.string(), pa.int64()
        types = {
            "object_key": text, "member": text, "line_number": number, "line": pa.binary(), "kind": text, "line_count": number
        }
        buf: dict[str, list] = {name: [] for name in types}

        def add(key, member, kind, numbers=(None,), lines=(None,), line_count=None):
            rows = len(lines)
            for name, values in zip(types, ([key] * rows, [member] * rows, numbers, lines, [kind] * rows, [line_count] * rows)):
                buf[name].extend(values)

        def flush():
            batch = pa.record_batch([pa.array(buf[name], kind) for name, kind in types.items()], names=list(types))
            for values in buf.values():
                values.clear()
            return batch

        def line_blocks(member):
            """The lines of a member, without their line feeds, in lists of about ``read_bytes``."""
            parts = []
            while block := member.read(read_bytes):
                head, *lines = block.split(b"\n")
                parts.append(head)
                if lines:
                    yield [b"".join(parts), *lines[:-1]]
                    parts = [lines[-1]]
            if last := b"".join(parts):
                yield [last]

        for batch in batches:
            for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
                    infos = [i for i in archive.infolist() if not i.is_dir()]
                except unreadable:
                    add(key, None, "not_zip")
                    continue
                try:
                    for info in infos:
                        count = 0
                        with archive.open(info) as member:
                            for lines in line_blocks(member):
                                add(key, info.filename, "line", range(count + 1, count + len(lines) + 1), lines)
                                count += len(lines)
                                if len(buf["line"]) >= max_rows:
                                    yield flush()
                        add(key, info.filename, "member", line_count=count)
                except unreadable:
                    add(key, None, "not_zip")
                if len(buf["line"]) >= max_rows:
                    yield flush()
        if buf["line"]:
            yield flush()

    return explode


def spread_archives(selected: DataFrame) -> DataFrame:
    """Deal archives out to tasks of about equal size.

    Many archives fit into one part of a table file, and one task would unzip, and later check and decode, them all.
    """
    cores = selected.sparkSession.sparkContext.defaultParallelism
    count, size = selected.agg(F.count(F.lit(1)), F.sum("size_bytes")).first()
    tasks = min(count, max(2 * cores, (size or 0) // BYTES_PER_TASK))
    return selected.repartition(max(1, tasks), "object_key")


def unzip_archives(selected: DataFrame) -> DataFrame:
    """Rows of (object_key, member, line_number, line, kind, line_count) for selected archives.

    kind is 'line' for a member's line, 'member' for one row per file member (with its line count),
    and 'not_zip' when the object is not a readable ZIP archive.
    """
    return selected.select("object_key", "content").mapInArrow(_explode_archives(), UNZIPPED_SCHEMA)


def stage_archive_lines(
    spark: SparkSession,
    objects: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    work_dir: str,
) -> DataFrame:
    """Unzip the selected archives once into ``work_dir`` and return the staged rows.

    The staged copy is partitioned by feed, so decoding one feed reads only that feed's lines.
    Arrow batches into the unzip step are kept to a few archives each, because one row holds a
    whole archive's bytes.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "4")
    try:
        path = f"{work_dir}/archive_lines"
        mode = "overwrite"
        for content in selected_content(objects, start, end):
            (
                unzip_archives(spread_archives(content))
                .withColumn("feed", route(F.col("member")))
                .write.mode(mode)
                .partitionBy("feed")
                .parquet(path, compression="zstd")
            )
            mode = "append"
    finally:
        spark.conf.set(key, previous)
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def route(member: Column) -> Column:
    """The feed of a member name: the first feed name it contains (case-sensitive), else null."""
    expr = None
    for feed in FEED_ORDER:
        expr = (F.when if expr is None else expr.when)(member.contains(feed), F.lit(feed))
    return expr


def unreadable_archives(staged: DataFrame) -> DataFrame:
    """Keys of selected objects that are not readable ZIP archives.

    Sets of archive keys are broadcast where lines are joined with them: there is one key for thousands of lines.
    """
    return staged.where(F.col("feed").isNull() & (F.col("kind") == NOT_ZIP)).select("object_key").distinct()


def readable_lines(staged: DataFrame) -> DataFrame:
    """Staged line rows (with their feed) of the readable selected archives."""
    lines = staged.where(F.col("kind") == LINE)
    return lines.join(F.broadcast(unreadable_archives(staged)), "object_key", "left_anti")


def archive_members(staged: DataFrame) -> DataFrame:
    """Lines of every file member of the readable selected archives."""
    return readable_lines(staged).select("object_key", "member", "line_number", "line")


def route_members(staged: DataFrame) -> DataFrame:
    """One row per file member of the readable selected archives, with its feed and line count."""
    members = staged.where(F.col("kind") == MEMBER)
    return members.join(unreadable_archives(staged), "object_key", "left_anti").select(
        "object_key", "member", "feed", "line_count"
    )


def _stripped_text(line: Column) -> Column:
    """A line's text without the Unicode white space around it; both the check and decoding use it.

    Few lines have any, which their first and last character tell without a search through the line. Most start
    and end with the brackets of a JSON object, which is seen without a regular expression.
    """
    text = line.cast("string")
    ends = F.concat(F.left(text, F.lit(1)), F.right(text, F.lit(1)))
    stripped = F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    bare = text.startswith("{") & text.endswith("}")
    return F.when(bare, text).when(ends.rlike(r"(?U)[\s\x1c-\x1f]"), stripped).otherwise(text)


def line_problem(line: Column, text: Column | None = None) -> Column:
    """Why a line cannot be loaded as one JSON object, or null when it can; ``text`` is its stripped text, if known.

    The text must be valid UTF-8, non-blank, exactly one JSON value, and that value an object. The
    parser stops at the first closing bracket, so the text is parsed in front of one and of two more
    array elements: only a single value gives arrays of two and three. A text without a closing bracket
    cannot end the array early, so one of the two is enough for it.
    """
    raw, text = line.cast("string"), _stripped_text(line) if text is None else text

    def elements(rest: str) -> Column:
        wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(rest)))
        return F.size(F.try_variant_get(wrapped, "$", "array<variant>"))

    one_value = (elements(",1]") == 2) & (~text.contains("]") | (elements(",1,1]") == 3))
    return (
        F.when(~F.is_valid_utf8(raw), F.lit(NOT_UTF8))
        .when(text == "", F.lit(BLANK))
        .when(~F.coalesce(one_value, F.lit(False)), F.lit(NOT_JSON))
        .when(F.substring(text, 1, 1) != "{", F.lit(NOT_OBJECT))
    )


def validate_archive_lines(staged: DataFrame) -> DataFrame:
    """Every failing line of a routed member, and every unreadable selected object."""
    lines = readable_lines(staged).where(F.col("feed").isNotNull())
    # The text is a column of its own, as it would otherwise be stripped again for every test. The reason comes from a
    # generator, as a filter on a plain column would move to the scan and strip the text there for every test.
    lines = lines.withColumn("_text", _stripped_text(F.col("line")))
    reason = F.stack(F.lit(1), line_problem(F.col("line"), F.col("_text"))).alias("reason")
    failing = lines.select("object_key", "member", "line_number", reason).where(F.col("reason").isNotNull())
    unreadable = unreadable_archives(staged).select(
        "object_key",
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("long").alias("line_number"),
        F.lit(NOT_ZIP).alias("reason"),
    )
    return failing.unionByName(unreadable)


def rejected_archives(validation: DataFrame) -> DataFrame:
    """Keys of archives with any validation finding; such an archive loads nothing."""
    return validation.select("object_key").distinct()


def _json_string_schema(table: str) -> str:
    return ", ".join(f"`{c}` string" for c in feed_columns(table))


def decode_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed raw rows from JSON-object lines of one feed, stamped with the archive key.

    Each key's value is taken as text: a JSON string unchanged, a number or boolean as JSON text. The
    parser would write numbers its own way (1.50 as 1.5), so it gets them as strings, except in a nested
    value, which is kept as JSON.
    ``device_is_mobile`` must be a JSON boolean; coordinates may be numbers or numeric strings.
    """
    text, schema = F.col("_text"), _json_string_schema(table)
    lines = lines.select("object_key", _stripped_text(F.col("line")).alias("_text"))
    # A column of its own, as each line would otherwise be parsed again for every value taken from it.
    quoted = F.when(text.rlike(NUMBER_VALUE), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)
    lines = lines.withColumn("_parsed", F.from_json(quoted, schema))
    parsed, nested = F.col("_parsed"), F.from_json(text, schema)
    columns = []
    for field in RAW_SCHEMAS[table].fields:
        name = field.name
        if name == "input_file_name":
            columns.append(F.col("object_key").alias(name))
        elif name == "device_is_mobile":
            flag = F.from_json(text, "`device_is_mobile` boolean")
            columns.append(flag["device_is_mobile"].alias(name))
        elif name in ("geo_latitude", "geo_longitude"):
            value = parsed[name]
            numeric = value.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
            columns.append(F.when(numeric, F.trim(value).try_cast("double")).alias(name))
        else:
            value = F.when(parsed[name].startswith("[") | parsed[name].startswith("{"), nested[name]).otherwise(parsed[name])
            columns.append(value.alias(name))
    return lines.select(*columns)


def feed_lines(staged: DataFrame, validation: DataFrame, feed: str) -> DataFrame:
    """Lines of members routed to ``feed`` in readable archives that validation did not reject."""
    return (
        readable_lines(staged)
        .where(F.col("feed") == F.lit(feed))
        .join(F.broadcast(rejected_archives(validation)), "object_key", "left_anti")
    )


def decode_feed(staged: DataFrame, validation: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed that the selected, valid archives load."""
    return decode_lines(feed_lines(staged, validation, feed), FEED_TABLE[feed])


def participating_archives(staged: DataFrame, validation: DataFrame, feed: str) -> DataFrame:
    """Archives whose rows of ``feed`` a load replaces: readable, not rejected, and holding at least
    one member routed to the feed, even an empty one."""
    return (
        route_members(staged)
        .where(F.col("feed") == F.lit(feed))
        .select("object_key")
        .distinct()
        .join(rejected_archives(validation), "object_key", "left_anti")
    )


def schema_drift(staged: DataFrame, validation: DataFrame) -> DataFrame:
    """Per routed member: its JSON-object lines, those lacking expected keys or holding others."""
    lines = readable_lines(staged).where(F.col("feed").isNotNull()).join(
        validation.where(F.col("line_number").isNotNull()).select(
            "object_key", "member", "line_number"
        ),
        ["object_key", "member", "line_number"],
        "left_anti",
    )
    expected = F.col("feed")
    expected_keys = None
    for feed in FEED_ORDER:
        names = F.array(*[F.lit(c) for c in feed_columns(FEED_TABLE[feed])])
        expected_keys = (F.when if expected_keys is None else expected_keys.when)(
            expected == feed, names
        )
    keys = F.json_object_keys(_stripped_text(F.col("line")))
    per_line = lines.select(
        "object_key",
        "member",
        "feed",
        (F.size(F.array_except(expected_keys, keys)) > 0).alias("missing"),
        F.array_except(keys, expected_keys).alias("extra"),
    )
    counts = per_line.groupBy("object_key", "member", "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("missing").alias("missing_key_lines"),
        F.count_if(F.size("extra") > 0).alias("extra_key_lines"),
    )
    extra = (
        per_line.select("object_key", "member", F.explode("extra").alias("key"))
        .distinct()
        .groupBy("object_key", "member")
        .agg(F.array_sort(F.collect_list("key")).alias("extra_keys"))
    )
    return counts.join(extra, ["object_key", "member"], "left").select(
        "object_key",
        "member",
        "feed",
        "lines",
        "missing_key_lines",
        "extra_key_lines",
        F.coalesce("extra_keys", F.array().cast("array<string>")).alias("extra_keys"),
    )
