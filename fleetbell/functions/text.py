"""Case folding, wording templates, and cutting text into lines and blocks of lines."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, bind_once


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A to Z only, so that look-alike letters never turn into a keyword.

    ``lower`` folds all of Unicode, but is the faster way where the text is pure ASCII.
    """
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        folded
    )


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove outer spaces, tabs, CRs and LFs; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(" \t\r\n"))


def mask_digits(text: ColumnOrName) -> Column:
    """Replace each run of digits by '#'."""
    return F.regexp_replace(text, "[0-9]+", "#")


def template(text: ColumnOrName) -> Column:
    """A message's wording without its case, numbers and spacing, which copies of one notice share."""
    return F.trim(F.regexp_replace(mask_digits(ascii_lower(text)), r"[ \t\r\n]+", " "))


def split_lines(text: ColumnOrName) -> Column:
    """The lines of a text without its trailing LFs. Only LF ends a line; CR is an ordinary character."""
    return F.split(F.rtrim(text, F.lit("\n")), "\n")


def split_line_blocks(text: ColumnOrName, opens: Callable[[Column], Column]) -> Column:
    """Cut a text before every line for which ``opens`` holds; lines before the first cut are dropped.

    Gives an array of ``(line_no, head, body, next_head)``: the opening line and its number, the lines
    up to the next cut, and the line that opens the next block, if any. The text is already one value
    in one row, so this takes no shuffle, and its time is linear in the text's length.
    """

    def blocks(lines: Column, starts: Column) -> Column:
        def block(start: Column, place: Column) -> Column:
            end = F.coalesce(F.get(starts, place + 1), F.size(lines))
            inside = F.array_remove(F.sequence(start, end - 1), start)
            return F.struct(
                (start + 1).alias("line_no"),
                F.get(lines, start).alias("head"),
                F.transform(inside, lambda index: F.get(lines, index)).alias("body"),
                F.get(lines, end).alias("next_head"),
            )

        return F.transform(starts, block)

    def cut(lines: Column) -> Column:
        starts = F.array_compact(
            F.transform(lines, lambda line, index: F.when(opens(line), index))
        )
        return bind_once(starts, lambda bound: blocks(lines, bound))

    return bind_once(split_lines(text), cut)
