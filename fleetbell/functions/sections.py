"""Parse the package list and version changes from a package manager's upgrade output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, bind_once, to_column
from fleetbell.functions.text import split_lines

# Package manager output format: a header with the item count, then 'PACKAGE OLD -> NEW' for each item.
HEADER_PATTERN = r"\A==> Upgrading ([0-9]+) outdated package"
ITEM_MARKER = "->"
ITEM_PATTERN = r"(?s)\A(\S+) (.+) -> (\S+)\z"

_CLOSED = -1
_UNBOUNDED = 2**63 - 1


def is_header(text: ColumnOrName, header_pattern: str = HEADER_PATTERN) -> Column:
    """Check whether a line is a header, or whether a full output starts with one."""
    return F.rlike(text, F.lit(header_pattern))


def extract_counted_section(
    output: ColumnOrName,
    header_pattern: str = HEADER_PATTERN,
    marker: str = ITEM_MARKER,
) -> Column:
    """Extract the lines from the first header, which declares N items, through the Nth line containing ``marker``.

    Returns an array of ``(line_no, line, role)``, where role is 'header', 'item' or 'other'. Another header
    inside the section, or directly after a header, resets the count. With fewer than N items, the section
    extends to the end of the output. Markers after the section are ignored. With no header, the array is empty.

    Parsing uses a per-row array aggregate, so only the extracted lines are ever shuffled.
    """

    def build_state(offset: Column, length: Column, remaining: Column) -> Column:
        return F.struct(
            offset.alias("skipped"),
            length.alias("kept"),
            remaining.cast("bigint").alias("awaited"),
        )

    def merge_line(state: Column, line: Column) -> Column:
        offset = state["skipped"]
        length = state["kept"]
        remaining = state["awaited"]
        declared_count = F.coalesce(
            F.regexp_extract(line, header_pattern, 1).try_cast("bigint"),
            F.lit(_UNBOUNDED),
        )
        next_remaining = (
            F.when(~line.contains(marker), remaining)
            .when(remaining > 1, remaining - 1)
            .otherwise(_CLOSED)
        )
        return (
            F.when(remaining == _CLOSED, state)
            .when(
                is_header(line, header_pattern),
                build_state(offset, length + 1, declared_count),
            )
            .when(length == 0, build_state(offset + 1, length, remaining))
            .when(remaining == 0, build_state(offset, length, F.lit(_CLOSED)))
            .otherwise(build_state(offset, length + 1, next_remaining))
        )

    def annotate_line(line: Column, line_no: Column) -> Column:
        role = (
            F.when(is_header(line, header_pattern), "header")
            .when(line.contains(marker), "item")
            .otherwise("other")
        )
        return F.struct(
            line_no.alias("line_no"), line.alias("line"), role.alias("role")
        )

    def parse_section(lines: Column) -> Column:
        def slice_section(state: Column) -> Column:
            first_line_no = state["skipped"] + 1
            return F.transform(
                F.slice(lines, first_line_no, state["kept"]),
                lambda line, i: annotate_line(line, first_line_no + i),
            )

        return F.aggregate(
            lines, build_state(F.lit(0), F.lit(0), F.lit(0)), merge_line, slice_section
        )

    return bind_once(split_lines(output), parse_section)


def join_section_lines(section: ColumnOrName) -> Column:
    """Join the lines returned by :func:`extract_counted_section` with LF."""
    return F.array_join(to_column(section)["line"], "\n")


def contains_watch_term(section: ColumnOrName, term: str) -> Column:
    """Check whether a section's text contains ``term`` as a case-sensitive substring."""
    return F.contains(section, F.lit(term))


def classify_version_change(
    old_version: ColumnOrName, new_version: ColumnOrName
) -> Column:
    """Classify a change as 'major', 'minor', 'patch' or 'downgrade' by the first numeric component that differs.

    Returns 'other' if none differs. If ``old_version`` is a comma-separated list, the last entry is used.
    """
    old_numbers = _extract_version_numbers(F.substring_index(old_version, ",", -1))
    directions = F.zip_with(
        old_numbers, _extract_version_numbers(new_version), _change_direction
    )

    def classify(changes: Column) -> Column:
        first_change = F.get(F.array_compact(changes), 0)
        bump_position = F.array_position(changes, "up")
        return (
            F.when(first_change.isNull(), "other")
            .when(first_change == "down", "downgrade")
            .when(bump_position == 1, "major")
            .when(bump_position == 2, "minor")
            .otherwise("patch")
        )

    return bind_once(directions, classify)


def _extract_version_numbers(version: ColumnOrName) -> Column:
    return F.regexp_extract_all(version, F.lit("[0-9]+"), 0)


def _change_direction(old: Column, new: Column) -> Column:
    old_key = _numeric_sort_key(old)
    new_key = _numeric_sort_key(new)
    return F.when(new_key > old_key, "up").when(new_key < old_key, "down")


def _numeric_sort_key(digits: Column) -> Column:
    """Build a key that sorts digit strings of any length numerically. Null is treated as zero."""
    significant_digits = F.ltrim(F.coalesce(digits, F.lit("")), F.lit("0"))
    return F.struct(
        F.length(significant_digits).alias("width"), significant_digits.alias("digits")
    )
