"""Read and write tables as multi-row INSERT scripts, which are parsed but never executed.

    INSERT INTO room (room_id, room_number) VALUES (1, '101'), (2, 'it''s');

Values are unquoted numbers, NULL, TRUE, FALSE, or single-quoted strings. In strings, quotes and
backslashes are doubled or backslash-escaped, and a backslash before n, r, t or 0 denotes a control
character; all other characters are literal. Comment lines may appear between statements.
Expressions are not supported.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from innledger.functions.statuses import first_failure_reason
from innledger.operators.joins import lookup_join, semi_join, anti_join, union_by_name
from innledger.operators.ordering import preceding_max, with_running
from innledger.operators.suspects import split_candidate_matches
from innledger.schema import Field, Table
from innledger.sources.row_values import explode_rows
from innledger.sources.scratch import written

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_STRING_CONTENT = r"(?:[^'\\]++|''|\\['\"\\nrt0])*+"
_VALUE = rf"(?:'{_STRING_CONTENT}'|[-+]?+[0-9.]++(?:[eE][-+]?+[0-9]++)?+|(?i:NULL|TRUE|FALSE))"
_COMMA = r"\s*+,\s*+"
_MORE_VALUES = rf"(?:{_COMMA}{_VALUE})*+"
_ROW = rf"\(\s*+{_VALUE}{_MORE_VALUES}\s*+\)"
_MORE_ROWS = rf"(?:{_COMMA}{_ROW})*+"
_INSERT_TARGET = r"(?i)\AINSERT\s++INTO\s++(?:`?\w++`?\.)?`?(\w++)`?"
_INSERT_HEADER = rf"{_INSERT_TARGET}\s*+(?:\(([\w\s,`]++)\))?+\s*+VALUES\s*+"
_INSERT_STATEMENT = rf"{_INSERT_HEADER}{_ROW}{_MORE_ROWS}\s*+\z"
_USE_STATEMENT = r"(?i)\AUSE\s++\S++\s*+\z"
_LEADING_COMMENTS = r"\A(?:\s++|--[^\n]*+)++"
_UNTERMINATED_COMMENT = r"\A(?:[^\n']*+\n)?(?:\s++|--[^\n]*+\n)*+--[^\n]*+\z"

# Row and statement fragments produced by splitting on a semicolon inside a string literal.
_ROW_START = rf"\(\s*+(?:{_VALUE}{_COMMA})*+'{_STRING_CONTENT}\z"
_ROW_MIDDLE = rf"\A{_STRING_CONTENT}(?:'{_MORE_VALUES}{_COMMA}'{_STRING_CONTENT})?+\z"
_ROW_END = rf"\A{_STRING_CONTENT}'{_MORE_VALUES}\s*+\)"
_FIRST_FRAGMENT = rf"{_INSERT_HEADER}((?:{_ROW}{_COMMA})*+)({_ROW_START})"
_MIDDLE_FRAGMENT = rf"{_ROW_END}{_MORE_ROWS}{_COMMA}({_ROW_START})"
_LAST_FRAGMENT = rf"{_ROW_END}{_MORE_ROWS}\s*+\z"


def write_insert_scripts(
    df: DataFrame,
    table: Table,
    folder: str,
    rows_per_statement: int = 100,
    heading: str = "",
) -> None:
    """Write ``df`` to a new folder of UTF-8 scripts, one file per partition, without a shuffle.

    The ``heading``, such as a comment line, is prepended to every statement.
    """
    header = f"{heading}INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES\n"
    literals = concat_ws(", ", *(_to_sql_literal(field) for field in table.fields))

    def build_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, len(batch), rows_per_statement), len(batch)]
            groups = pa.ListArray.from_arrays(
                offsets, batch.column(0).cast(pa.string())
            )
            yield pa.record_batch([pc.binary_join(groups, ",\n")], names=["value"])

    tuples_df = df.select(concat(lit("("), literals, lit(")")).alias("value"))
    statement = concat(lit(header), "value", lit(";"))
    tuples_df.mapInArrow(build_bodies, "value string").select(statement).write.text(
        folder
    )


def read_statements(spark: SparkSession, scripts: str) -> DataFrame:
    """Parse the statements in all script files, without requiring one task to read a whole file.

    Spark splits the input on every semicolon. Fragments form one statement only if each matches
    the grammar for its position, so a stray quote cannot corrupt other statements. A split
    statement is flagged ``cut`` and stays in parts with the same ``start``; only individual rows
    are reassembled. Each part has a ``part`` number, ``file``, ``target`` table, ``header``, a
    ``body`` of complete rows, and a ``fault`` unless it is a well-formed INSERT.

    Fragments are ordered by metadata only. Their text is shuffled only if it may have been split.
    """
    fragments = written(_read_fragments(spark, scripts))
    dependent = written(
        _find_dependent_fragments(written(_build_fragment_metadata(fragments)))
    )
    candidates, standalone = split_candidate_matches(
        fragments, [dependent.select("place")]
    )

    texts = candidates.selectExpr(
        "place", "middle", "guess", "preamble || header || body AS value"
    )
    statement = _strip_leading_comments(
        expr("IF(coalesce(in_comment, guess), '--' || value, value)")
    )
    annotated = written(texts.join(dependent, "place", "left")).withColumn(
        "statement", statement
    )
    unsplit_parts = _build_single_fragment_parts(
        _parse_statements(annotated.filter("start IS NULL"))
    )
    split_parts = _reassemble_split_parts(
        annotated.filter("place = start"), annotated.filter("place > start")
    )
    parts = union_by_name(
        [
            _build_single_fragment_parts(standalone),
            written(union_by_name([unsplit_parts, split_parts])),
        ]
    )
    return parts.withColumn("file", col("start.file"))


def inserted_rows(
    statements: DataFrame,
    table: Table,
    script_table: str | None = None,
    script_columns: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows inserted into a table, and the rejected statements with a ``reason``.

    Values are matched to columns by name; omitted columns get their defaults. ``script_table`` is
    an alternative table name used in the scripts. ``script_columns`` maps script column names to
    table columns and defines their default order. Each statement is loaded or rejected as a whole.
    Inserts into other tables and USE statements are skipped.
    """
    target_names = ("", table.name, (script_table or table.name).lower())
    relevant = statements.filter(col("target").isin(*target_names)).filter(
        "NOT fault <=> 'no_data'"
    )
    columns = _resolve_insert_columns(
        script_columns or {name: name for name in table.columns}
    )
    known_column_count = size(array_intersect("columns", lit(table.columns)))
    reason = first_failure_reason(
        syntax=isnotnull("fault"), column_names=known_column_count != size("columns")
    )
    parts = relevant.withColumn("columns", columns).withColumn("reason", reason)
    rows = written(_parse_typed_rows(parts, table))

    invalid_rows = rows.filter("_reason IS NOT NULL")
    # min() prefers value_count over value_type, since a wrong count can cause the type error.
    rejections = invalid_rows.groupBy(col("_part").alias("part")).agg(
        F.min("_reason").alias("reason")
    )
    if invalid_rows.isEmpty():
        rejections = rejections.limit(0)
    else:
        candidates, unaffected = split_candidate_matches(
            rows, [invalid_rows.select("_start")]
        )
        rows = union_by_name(
            [unaffected, anti_join(candidates, invalid_rows, "_start")]
        )
        rejections = written(rejections)
    rejected = relevant.join(rejections, "part").withColumn(
        "statement", concat("header", "body")
    )
    return rows.select(*table.columns), rejected.select("file", "reason", "statement")


def _read_fragments(spark: SparkSession, scripts: str) -> DataFrame:
    """Split scripts on semicolons and parse each fragment as a comment ``preamble`` and statement.

    Each fragment also records how it would parse if it began inside a string literal or comment.
    Until that is known, ``guess`` assumes it begins in a comment if only that yields a header.
    """
    location = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
    )
    text = col("value")
    raw_df = spark.read.text(scripts, lineSep=";", recursiveFileLookup=True)
    fragments = raw_df.select(
        location.alias("place"), make_valid_utf8(text).alias("value")
    ).select(
        "place",
        "value",
        text.rlike(_ROW_MIDDLE).alias("middle"),
        text.rlike(_MIDDLE_FRAGMENT).alias("bridges"),
        text.rlike(_LAST_FRAGMENT).alias("closes"),
        text.rlike(_UNTERMINATED_COMMENT).alias("comments"),
        text.contains("\n").alias("ends_line"),
        _strip_leading_comments(text).alias("alone"),
        _strip_leading_comments(concat(lit("--"), text)).alias("after_comment"),
    )
    likely_in_comment = ~col("alone").rlike(_INSERT_HEADER) & col(
        "after_comment"
    ).rlike(_INSERT_HEADER)
    statement = expr("IF(guess, after_comment, alone)")
    fragments = _parse_statements(
        fragments.withColumn("guess", likely_in_comment).withColumn(
            "statement", statement
        )
    )

    def extract_opening_header(column: str) -> Column:
        is_well_formed = isnull("fault") & (col(column) == col("statement"))
        return when(
            ~is_well_formed & col(column).rlike(_FIRST_FRAGMENT),
            regexp_extract(column, _INSERT_HEADER, 0),
        )

    preamble_length = octet_length(text) - octet_length("statement")
    columns = {
        "preamble": substr(text.cast("binary"), lit(1), preamble_length).cast("string"),
        "opens": extract_opening_header("alone"),
        "opens_after_comment": extract_opening_header("after_comment"),
    }
    return fragments.withColumns(columns).drop(
        "value", "alone", "after_comment", "statement"
    )


def _strip_leading_comments(text: Column) -> Column:
    return _strip_prefix(text, regexp_extract(text, _LEADING_COMMENTS, 0))


def _strip_prefix(text: Column, prefix: Column) -> Column:
    """Remove ``prefix`` from ``text``, slicing by bytes to avoid counting characters."""
    return substr(text.cast("binary"), octet_length(prefix) + 1).cast("string")


def _parse_statements(fragments: DataFrame) -> DataFrame:
    """Parse an unsplit ``statement`` into ``header``, ``body``, ``fault`` and ``target``."""
    statement = col("statement")
    failure_reason = first_failure_reason(
        no_data=statement.rlike(_USE_STATEMENT),
        syntax=~statement.rlike(_INSERT_STATEMENT),
    )
    return fragments.withColumn(
        "header", regexp_extract(statement, _INSERT_HEADER, 0)
    ).withColumns(
        {
            "body": _strip_prefix(statement, col("header")),
            "fault": failure_reason,
            "target": _extract_target_table(),
        }
    )


def _extract_target_table() -> Column:
    return lower(regexp_extract("header", _INSERT_TARGET, 1))


def _build_fragment_metadata(fragments: DataFrame) -> DataFrame:
    """Return each fragment's preceding context and the header it ``opens``, without its text.

    A boundary is a fragment that cannot be in the middle of a split statement. A ``run`` groups
    the fragments after one boundary, up to and including the next.
    """
    changes_comment_state = "comments OR closes OR ends_line"
    flags = fragments.drop("preamble", "header", "body", "fault", "target")
    flags = with_running(
        flags.withColumn("file", col("place.file")),
        ["file"],
        ["place"],
        last_stop=preceding_max(expr("IF(middle OR bridges, NULL, place)")),
        last_bridge=preceding_max(expr("IF(bridges, place, NULL)")),
        line=preceding_max(
            expr(f"IF({changes_comment_state}, struct(place, comments), NULL)")
        ),
    )
    return flags.selectExpr(
        "place",
        "closes",
        "last_bridge",
        "line.comments IS TRUE AS in_comment",
        "(line.comments IS TRUE) <> guess AS misread",
        "IF(line.comments, opens_after_comment, opens) AS opens",
        "struct(file, last_stop AS stop) AS run",
        "struct(file, IF(middle OR bridges, last_stop, place) AS stop) AS next_run",
    )


def _find_dependent_fragments(metadata: DataFrame) -> DataFrame:
    """Find fragments misparsed in isolation, or part of a split statement from ``start`` onward."""
    split_statements = written(_find_split_statements(metadata))
    joined = lookup_join(metadata, split_statements, "run")
    remaining = joined.filter("start IS NULL OR place <= start").drop("start", "header")
    remaining = remaining.filter("misread OR opens IS NOT NULL")
    annotated = lookup_join(
        remaining,
        split_statements.selectExpr("start AS place", "start", "header"),
        "place",
    )
    dependent = union_by_name(
        [
            joined.filter("place > start"),
            annotated.filter("misread OR start IS NOT NULL"),
        ]
    )
    return dependent.select("place", "in_comment", "last_bridge", "start", "header")


def _find_split_statements(metadata: DataFrame) -> DataFrame:
    """Return ``start`` and ``header`` for each run with both an opening and a closing fragment."""
    openers = metadata.filter("opens IS NOT NULL")
    closers = metadata.filter("closes")
    opened_runs = openers.selectExpr("next_run AS run")
    # A fragment that could either open or close a statement is assigned to the preceding one.
    openers = anti_join(openers, semi_join(closers, opened_runs, "run"), "place")
    opener = struct(col("place").alias("start"), col("opens").alias("header"))
    first_openers = openers.groupBy(col("next_run").alias("run")).agg(
        F.min(opener).alias("first")
    )
    return semi_join(first_openers, closers, "run").select("run", "first.*")


def _build_single_fragment_parts(fragments: DataFrame) -> DataFrame:
    """Convert each non-blank fragment into a single-part statement."""
    return fragments.filter("header <> '' OR body <> ''").selectExpr(
        "place AS start",
        "place.position * 2 AS part",
        "header",
        "body",
        "false AS cut",
        "fault",
        "target",
    )


def _reassemble_split_parts(
    first_fragments: DataFrame, later_fragments: DataFrame
) -> DataFrame:
    """Build one part for each fragment's complete rows, and one per row that spans fragments."""

    def select_body(
        fragments: DataFrame, body: Column, *extra_columns: Column
    ) -> DataFrame:
        return fragments.select(
            "start", "header", "place", body.alias("body"), *extra_columns
        )

    new_row_key = col("place").alias("row")
    continued_row_key = greatest("start", "last_bridge").alias("row")
    continuation = when(col("middle"), col("value")).otherwise(
        regexp_extract("value", _ROW_END, 0)
    )
    partial_rows = [
        select_body(
            first_fragments,
            regexp_extract("statement", _FIRST_FRAGMENT, 4),
            new_row_key,
        ),
        select_body(
            later_fragments, regexp_extract("value", _MIDDLE_FRAGMENT, 1), new_row_key
        ).filter("body <> ''"),
        select_body(later_fragments, continuation, continued_row_key),
    ]
    sorted_bodies = sort_array(collect_list(struct("place", "body")))["body"]
    part_number = expr("place.position * 2").alias("part")
    parts = [
        select_body(
            first_fragments,
            regexp_extract("statement", _FIRST_FRAGMENT, 3),
            part_number,
        ),
        select_body(
            later_fragments,
            regexp_extract("value", f"{_ROW_END}({_MORE_ROWS})", 1),
            part_number,
        ),
        union_by_name(partial_rows)
        .groupBy("start", "header", expr("row.position * 2 + 1").alias("part"))
        .agg(array_join(sorted_bodies, ";").alias("body")),
    ]
    non_empty_parts = (
        union_by_name(parts)
        .filter("body <> ''")
        .select("start", "part", "header", "body")
    )
    return non_empty_parts.withColumns(
        {"cut": lit(True), "target": _extract_target_table()}
    )


def _resolve_insert_columns(column_mapping: Mapping[str, str]) -> Column:
    """Return a statement's target columns, in the order of its values."""
    rename_map = create_map(
        *(lit(name) for pair in column_mapping.items() for name in pair)
    )
    header_columns = regexp_extract_all(
        lower(regexp_extract("header", _INSERT_HEADER, 2)), lit(r"\w+"), 0
    )
    mapped_columns = transform(
        header_columns, lambda name: coalesce(try_element_at(rename_map, name), name)
    )
    return when(size(header_columns) > 0, mapped_columns).otherwise(
        lit(list(column_mapping.values()))
    )


def _parse_typed_rows(parts: DataFrame, table: Table) -> DataFrame:
    """Parse parts into typed rows with ``_start``, ``_part`` and a rejection ``_reason``, if any.

    A part that already has a ``reason`` yields one placeholder row carrying that reason.
    """
    column_names = table.columns
    bodies = parts.select(
        col("start.position").alias("_start"),
        col("part").alias("_part"),
        col("reason").alias("_reason"),
        size("columns").alias("_width"),
        *(
            array_contains("columns", name).alias(f"_has_{name}")
            for name in column_names
        ),
        array(*(array_position("columns", name) for name in column_names)).alias(
            "places"
        ),
        expr("IF(reason IS NULL, body, '(NULL)') AS body"),
    )
    raw_df = explode_rows(bodies, [f"_text_{name}" for name in column_names])
    typed_df = raw_df.withColumns({field.name: _value(field) for field in table.fields})
    # A non-NULL token that casts to null is invalid for its column's type.
    cast_failed = " OR ".join(
        f"_text_{name} IS NOT NULL AND {name} IS NULL" for name in column_names
    )
    failure_reason = first_failure_reason(
        value_count=expr("value_count <> _width"), value_type=expr(cast_failed)
    )
    return typed_df.select(
        *column_names,
        "_start",
        "_part",
        coalesce("_reason", failure_reason).alias("_reason"),
    )


def _to_sql_literal(field: Field) -> Column:
    text = col(field.name).cast("string")
    if isinstance(field.type, StringType):
        for character in "'\\":
            text = replace(text, lit(character), lit(character * 2))
    if not isinstance(field.type, (NumericType, BooleanType)):
        text = concat(lit("'"), text, lit("'"))
    return coalesce(text, lit("NULL"))


def _value(field: Field) -> Column:
    parsed = col(f"_text_{field.name}").try_cast(field.type)
    default = expr(field.default or "NULL").cast(field.type)
    return when(col(f"_has_{field.name}"), parsed).otherwise(default)
