"""Parsing for deliveries of multiple CSV files with differing headers.

Spark's CSV source applies one header to all files, and can't split a file across tasks in multiline
mode. This module represents a delivery as a DataFrame of lines (`file_id`, `line_no`, `line`), so
each file is parsed with its own header and files of any size are splittable. All fields are strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelmill.functions.text import is_blank
from reelmill.operators.joins import lookup_join
from reelmill.sources.columns import MissingColumnsError
from reelmill.sources.scratch import materialize

LINES_PER_BLOCK = 65_536
MAX_RECORD_BYTES = 256 << 20
LINE_NUMBERS_PER_BYTE = 1 << 20

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
MONOTONIC_ID_STRIDE = 1 << 33

OPENS_QUOTED_CELL = r'(?:^|,)"(?:[^"]++|"")*+\z'
CLOSES_QUOTED_CELL = r'^(?:[^"]++|"")*+"(?:,|\z)'
STANDARD_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
ESCAPING_QUOTED_CELL = r'"(?:[^"\\]++|\\[\s\S]|"")*+"'


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as one row per line, with the file path as `file_id`.

    `line_no` is not consecutive, but preserves line order without a shuffle: it is the scaled byte
    offset of the line's split plus the row index within its partition. The result is materialized
    because another read might split the files differently.
    """
    index_in_partition = monotonically_increasing_id() % MONOTONIC_ID_STRIDE
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        (
            col("_metadata.file_block_start") * LINE_NUMBERS_PER_BYTE
            + index_in_partition
        ).alias("line_no"),
        col("value").alias("line"),
    )
    return materialize(lines)


def _count_occurrences(text: Column | str, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record, keeping the first `line_no`.

    A line with an odd number of quotes is a boundary (counted in `edges`) that opens or closes a
    multiline field. A running count of boundaries per file, computed in blocks, determines whether
    each line is inside such a field. A quote in the middle of an unquoted field is not a boundary.
    The lines of an unterminated field remain separate records. Raises `ValueError` if a record
    exceeds `MAX_RECORD_BYTES`, which most likely indicates two stray quotes.
    """
    line = col("line")
    is_boundary = (_count_occurrences(line, '"') % 2 == 1) & (
        line.rlike(OPENS_QUOTED_CELL) | line.rlike(CLOSES_QUOTED_CELL)
    )
    flagged_lines = lines.select(
        "file_id",
        "line_no",
        "line",
        shiftright("line_no", LINES_PER_BLOCK.bit_length() - 1).alias("block"),
        is_boundary.cast("int").alias("edges"),
    )

    def count_preceding_boundaries(window) -> Column:
        return F.sum("edges").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("edges")

    file_window = Window.partitionBy("file_id")
    block_offsets = (
        flagged_lines.groupBy("file_id", "block")
        .agg(F.sum("edges").alias("edges"))
        .select(
            "file_id",
            "block",
            count_preceding_boundaries(file_window.orderBy("block")).alias(
                "before_block"
            ),
            F.sum("edges").over(file_window).alias("in_file"),
        )
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    indexed_lines = flagged_lines.join(block_offsets, ["file_id", "block"]).withColumn(
        "before", col("before_block") + count_preceding_boundaries(block_window)
    )
    opening_boundary = col("before") - col("before") % 2
    is_multiline = (col("edges") == 1) | (col("before") % 2 == 1)
    is_closed = opening_boundary + 2 <= col("in_file")
    indexed_lines = materialize(
        indexed_lines.select(
            "file_id",
            "line_no",
            "line",
            when(is_multiline & is_closed, opening_boundary).alias("cell"),
        )
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    line_groups = indexed_lines.dropna(subset="cell").groupBy("file_id", "cell")
    first_line_no = F.min("line_no")
    record_sizes = line_groups.agg(
        first_line_no.alias("line_no"), F.sum(octet_length("line") + 1).alias("bytes")
    )
    oversized = (
        record_sizes.filter(col("bytes") > MAX_RECORD_BYTES)
        .orderBy("file_id", "line_no")
        .first()
    )
    if oversized:
        raise ValueError(
            f"file {oversized.file_id}, line {oversized.line_no}: a quoted cell runs on for "
            f"{oversized.bytes} bytes, and a record may have {MAX_RECORD_BYTES}"
        )
    merged = line_groups.agg(
        first_line_no.alias("line_no"),
        array_join(sorted_lines["line"], "\n").alias("line"),
    )
    return indexed_lines.filter(col("cell").isNull()).unionByName(merged).drop("cell")


class CsvDelivery:
    """Parses CSV files from a DataFrame of lines. Each file's first non-blank record is its header.

    By default each line is one record in Spark's CSV dialect. With `standard`, files are parsed as
    RFC 4180: quoted fields may contain line breaks and doubled quotes, and backslashes are literal.
    """

    def __init__(self, lines: DataFrame, standard: bool = False):
        self._records = merge_multiline_records(lines) if standard else lines
        header = F.min(when(~is_blank("line"), struct("line_no", "line")))
        self._quoted_cell = STANDARD_QUOTED_CELL if standard else ESCAPING_QUOTED_CELL
        self._escape = r'"(")' if standard else r'(?:"(?=")|\\)(["\\])'
        file_headers = self._records.groupBy("file_id").agg(
            header["line_no"].alias("header_no"),
            header["line"].alias("line"),
            count("*").alias("records"),
        )
        column_names = transform("cells", self._unquoted).alias("names")
        self._headers = materialize(
            self._with_cells(file_headers).select(
                "file_id", "header_no", "records", column_names
            )
        )

    def _with_cells(self, records: DataFrame) -> DataFrame:
        """Split `line` into the array `cells`, keeping quotes. The plan is independent of field count."""
        line = col("line")
        field_pattern = lit(f"({self._quoted_cell}(?=,)|[^,]*+),")
        regex_fields = regexp_extract_all(concat(line, lit(",")), field_pattern, 1)
        fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
        return records.withColumn("cells", fields).drop("line")

    def _unquoted(self, field: Column) -> Column:
        is_quoted = field.startswith('"') & field.rlike(rf"^{self._quoted_cell}\z")
        content = field.substr(lit(2), length(field) - 2)
        return when(is_quoted, regexp_replace(content, self._escape, "$1")).otherwise(
            field
        )

    def _lacking(self, columns: Sequence[str]) -> Column:
        required_names = lit(sorted(columns)).cast("array<string>")
        return coalesce(array_except(required_names, "names"), required_names)

    def check(self, required: Sequence[str]) -> DataFrame:
        """Return the header `names` and a sorted array of `missing` required columns per `file_id`."""
        return self._headers.select(
            "file_id", "names", self._lacking(required).alias("missing")
        )

    def refused(self, required: Sequence[str]) -> DataFrame:
        """Return `file_id` and `missing` for files rejected because they lack a required column."""
        return self.check(required).filter(size("missing") > 0).drop("names")

    def rows(self, columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
        """Return `file_id` and `columns` from the files whose header contains all of `required`.

        Empty fields, missing trailing fields and columns absent from a file's header are null.
        """
        positions = array(*(array_position("names", name) - 1 for name in columns))
        file_layouts = self._headers.select(
            "file_id",
            "header_no",
            "records",
            positions.cast("array<int>").alias("positions"),
            (size(self._lacking(required)) == 0).alias("accepted"),
        )
        data_records = lookup_join(
            self._records.filter(~is_blank("line")),
            file_layouts,
            "file_id",
            weight="records",
        ).filter(col("accepted") & (col("line_no") > col("header_no")))
        raw_fields = (
            get("cells", col("positions")[i]).alias(f"c{i}")
            for i in range(len(columns))
        )
        parsed_fields = (
            nullif(self._unquoted(col(f"c{i}")), lit("")) for i in range(len(columns))
        )
        raw_df = self._with_cells(data_records).select("file_id", *raw_fields)
        return raw_df.select("file_id", *parsed_fields).toDF("file_id", *columns)

    def load(
        self, columns: Sequence[str], required: Sequence[str], source: str
    ) -> DataFrame:
        """Like `rows`, but raise `MissingColumnsError` for the first file missing a required column."""
        rejected_file = self.refused(required).orderBy("file_id").first()
        if rejected_file:
            raise MissingColumnsError(
                f"{source} file {rejected_file.file_id}", rejected_file.missing
            )
        return self.rows(columns)
