"""Keeping the catalog in order: filling gaps, checking partners, erasing people, masked copies.

Inputs are tables as ``load_table`` returns them (missing-value tokens already NULL), unless
a function says that it takes them as stored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from reelframe.functions.catalog import MISSING_TOKEN, list_items
from reelframe.plans.catalog_summaries import REFERENCES
from reelframe.plans.feed_profile import utc_day
from reelframe.plans.masking import mask_column
from reelframe.session import materialize, spread
from reelframe.sources.json_text import parse_strict

# Catalog column, partner field, and the catalog cell as that field gives it.
FILLABLE = [("primaryTitle", "title", lambda c: c), ("isAdult", "adult", lambda c: c),
            ("startYear", "year", lambda c: c), ("runtimeMinutes", "runtime", lambda c: c.cast("double")),
            ("genres", "genres", lambda c: F.when(F.size(list_items(c)) > 0, list_items(c)))]


def _present(field: str) -> Column:
    """A partner's value; an empty list is none, an adult flag a number."""
    value = F.col(field)
    return F.when(F.size(value) > 0, value) if field == "genres" else value.cast("int") if field == "adult" else value


def fill_gaps(basics: DataFrame, records: DataFrame) -> DataFrame:
    """Missing catalog values filled from the newest partner record that has them.

    ``records`` are typed feed titles with ``received_at``; newest is by updated (NULL last), then
    received_at, then record_id.  Each value is filled on its own and ``filled`` names those that
    were.  A title has one row of candidates, whatever the number of its records.
    """
    newest = F.struct("updated", "received_at", "record_id")
    found = records.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(*[
        F.max_by(_present(field), F.when(_present(field).isNotNull(), newest)).alias(f"new_{column}")
        for column, field, _ in FILLABLE])
    titles = basics.select("tconst", *[cell(F.col(column)).alias(column) for column, _, cell in FILLABLE])
    names = sorted(column for column, _, _ in FILLABLE)
    filled = F.filter(F.array(*[F.when(F.col(c).isNull() & F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in names]),
                      lambda c: c.isNotNull())
    return titles.join(found, "tconst", "left").select(
        "tconst", *[F.coalesce(column, f"new_{column}").alias(column) for column, _, _ in FILLABLE],
        filled.alias("filled"))


def partner_accuracy(history: DataFrame, records: DataFrame) -> DataFrame:
    """How often partner records agree with the catalog of the day they arrived.

    ``history`` is ``title_history``, ``records`` are typed feed titles with ``partner`` and
    ``received_at``.  Values are compared where both sides have one; genres as sets.
    """
    versions = history.select(F.col("tconst").alias("id"), "valid_from", "valid_to",
                              *[cell(F.col(column)).alias(f"our_{column}") for column, _, cell in FILLABLE])
    day = utc_day("received_at")
    held = ((F.col("tconst") == F.col("id")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))

    def items(value: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(value, lambda item: item != "")))

    comparisons = []
    for column, field, _ in FILLABLE:
        ours, theirs = F.col(f"our_{column}"), _present(field)
        equal = items(ours) == items(theirs) if field == "genres" else ours == theirs
        comparisons.append(F.struct(F.lit(field).alias("field"), equal.alias("equal")))
    return (records.join(versions, held).select("partner", F.inline(F.array(*comparisons)))
            .where(F.col("equal").isNotNull()).groupBy("partner", "field")
            .agg(F.count("*").alias("compared_count"), F.count_if("equal").alias("equal_count")))


# --- erasing people -----------------------------------------------------------------

# Strings, brackets and the other values of a JSON text.
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}"]+')
_DEPTH = {"{": 1, "[": 1, "}": -1, "]": -1}


def _value_end(line: str, at: int) -> int:
    """Where the value that starts at ``at`` ends, however deeply it is nested."""
    depth = 0
    for token in _TOKEN.finditer(line, at):
        depth += _DEPTH.get(token[0], 0)
        if not depth:
            return token.end()
    raise ValueError(f"a value is not closed at {at}")


def _cast_spans(line: str) -> list[tuple[int, int, object]]:
    """``(start, stop, element)`` of each element of the lists under the key ``cast``; where a list
    ends, its end twice and None.

    The line is an object; its text is followed from value to value, so that what stays is
    copied as it stands.
    """
    found, at = [], line.index("{") + 1
    while (key := _TOKEN.search(line, at))[0] != "}":
        value = _TOKEN.search(line, key.end())
        at = _value_end(line, value.start())
        if value[0] == "[" and json.loads(key[0]) == "cast":
            inner = value.end()
            while (element := _TOKEN.search(line, inner))[0] != "]":
                inner = _value_end(line, element.start())
                found.append((element.start(), inner, parse_strict(line[element.start():inner])[1]))
            found.append((at, at, None))
    return found


def _person(element) -> str | None:
    name = element.get("nconst") if isinstance(element, dict) else None
    return name if isinstance(name, str) else None


def without_cast(line: str, people: set[str]) -> str:
    """An object line without the elements of ``cast`` that are one of ``people``; the rest as it stands."""
    pieces, done, kept, gone = [], 0, [], False
    for start, stop, element in _cast_spans(line):
        if start == stop:  # a list ends here
            if gone:
                pieces += [line[done:kept[0]], ", ".join(kept[1:]), "]"]
                done = stop
            kept, gone = [], False
            continue
        kept = kept or [start]
        if _person(element) in people and _person(element) is not None:
            gone = True
        else:
            kept.append(line[start:stop])
    return "".join(pieces) + line[done:]


def _erase_from_feed(feed: DataFrame, people: DataFrame) -> DataFrame:
    """The feed with ``new_line``; only the people named in each line are looked up."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for line in batch.column("line").to_pylist():
                status, value = parse_strict(line)
                cast = value.get("cast") if status == "object" else None
                found.append([p for p in map(_person, cast) if p] if isinstance(cast, list) else [])
            yield pa.RecordBatch.from_arrays([batch.column("record_id"), pa.array(found, pa.list_(pa.string()))],
                                             ["record_id", "people"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [without_cast(line, set(gone)) if gone else line for line, gone in
                     zip(batch.column("line").to_pylist(), batch.column("gone").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.string())],
                                             [*batch.schema.names, "new_line"])

    hits = (spread(feed.select("record_id", "line")).mapInArrow(named, "record_id bigint, people array<string>")
            .select("record_id", F.explode("people").alias("nconst")).join(people, "nconst", "left_semi")
            .groupBy("record_id").agg(F.collect_set("nconst").alias("gone")))
    marked = feed.join(hits, "record_id", "left")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema)
    return marked.mapInArrow(rewrite, f"{columns}, new_line string").drop("gone")


def _erase_from_crew(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Crew lists without ``people``, in columns ``new_directors`` and ``new_writers``."""
    lists = ["directors", "writers"]
    named = crew.select("tconst", F.explode(F.concat(*[F.coalesce(list_items(c), F.array().cast("array<string>"))
                                                       for c in lists])).alias("nconst"))
    hits = (named.join(people, "nconst", "left_semi").groupBy(F.col("tconst").alias("hit"))
            .agg(F.collect_set("nconst").alias("gone")))

    def left(column: str) -> Column:
        items = F.split(column, ",", -1)
        kept = F.filter(items, lambda item: ~F.array_contains("gone", item))
        return F.when(F.col("gone").isNull() | (F.size(kept) == F.size(items)), F.col(column)).when(
            F.exists(kept, lambda item: item != ""), F.array_join(kept, ",")).otherwise(F.lit(MISSING_TOKEN))

    marked = crew.join(hits, F.col("tconst") == F.col("hit"), "left")
    return marked.select(*crew.columns, *[F.when(F.col(c).isNotNull(), left(c)).alias(f"new_{c}") for c in lists])


def erase_people(tables: dict[str, DataFrame], people: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the four tables that name people without ``people(nconst)``; returns them and a summary.

    ``tables`` are name_basics, title_principals, title_crew and title_feed as stored.  People and
    credits lose rows, crew lists and the ``cast`` of feed lines lose items.  The summary has
    ``table_name, deleted_rows, changed_rows, kept_rows``.
    """
    people = people.select("nconst").distinct()
    new = {"title_crew": _erase_from_crew(tables["title_crew"], people),
           "title_feed": _erase_from_feed(tables["title_feed"], people)}
    new |= {name: tables[name].join(people, "nconst", "left_anti").select(*tables[name].columns)
            for name in ("name_basics", "title_principals")}
    written, counts = {}, []
    for name, table in tables.items():
        rows = materialize(new[name], f"erased-{name}")
        replaced = {c.removeprefix("new_"): c for c in rows.columns if c.startswith("new_")}
        changed = F.lit(False)
        for old, renewed in replaced.items():
            changed |= ~F.col(old).eqNullSafe(F.col(renewed))
        before, (kept, touched) = table.count(), rows.agg(F.count("*"), F.count_if(changed)).first()
        counts.append((name, before - kept, touched, kept))
        written[name] = rows.select(*[F.col(replaced.get(c, c)).alias(c) for c in table.columns])
    summary = people.sparkSession.createDataFrame(
        counts, "table_name string, deleted_rows bigint, changed_rows bigint, kept_rows bigint")
    return {name: materialize(rows, name) for name, rows in written.items()}, summary


# --- masked copies -------------------------------------------------------------------

_PREFIX = {"title_basics": "tt", "name_basics": "nm"}
# Table and column of every id: whether the cell is a list, and what its stand-ins start with.
IDS = {("title_basics", "tconst"): (False, "tt"), ("name_basics", "nconst"): (False, "nm")} | {
    (table, column): (is_list, _PREFIX[target]) for table, column, is_list, target in REFERENCES}


def keyed_digest(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits: of no use without the secret."""
    key = (secret if len(secret) <= 64 else sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def stand_in(digest: Column, prefix: str) -> Column:
    """``prefix`` and 38 decimal digits of a ``keyed_digest``: equal for equal values only."""
    return F.concat(F.lit(prefix), *[F.lpad(F.conv(F.substring(digest, at, 15), 16, 10), 19, "0") for at in (1, 16)])


def _each_id(cell: Column, is_list: bool, change: Callable[[Column], Column]) -> Column:
    """``change`` of an id, or of each in an array; empty ids and the missing-value token stay."""
    def changed(value: Column) -> Column:
        return F.when(value.isin("", MISSING_TOKEN), value).otherwise(change(value))

    return F.transform(cell, changed) if is_list else changed(cell)


def mask_catalog(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """A masked copy of the catalog tables as stored, with their columns and types.

    Ids become stand-ins that are the same in all tables, so the copy joins like the original.
    NULL, the missing-value token and ``ordering`` stay; everything else is masked by its kind.
    """
    key = secret.encode()

    def digests(table: str, column: str) -> Column:
        if (table, column) not in IDS:
            return F.col(column)
        is_list, _ = IDS[table, column]
        return _each_id(F.split(column, ",", -1) if is_list else F.col(column), is_list,
                        lambda value: keyed_digest(value, key)).alias(column)

    def new_cell(table: str, field: StructField) -> Column:
        cell = F.col(field.name)
        if (table, field.name) in IDS:
            is_list, prefix = IDS[table, field.name]
            ids = _each_id(cell, is_list, lambda digest: stand_in(digest, prefix))
            return F.array_join(ids, ",") if is_list else ids
        if field.name == "ordering":
            return cell
        masked = mask_column(cell, field.dataType)
        return F.when(cell == MISSING_TOKEN, cell).otherwise(masked) if isinstance(field.dataType, StringType) else masked

    # A stand-in reads its digest twice.  As columns of their own step, digests are computed once.
    return {name: rows.select(*[digests(name, c) for c in rows.columns])
            .select(*[new_cell(name, f).alias(f.name) for f in rows.schema]) for name, rows in tables.items()}
