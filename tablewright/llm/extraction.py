"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with adjacent paths usually share a template, so the lines in their longest common subsequence (LCS) are
removed as boilerplate. Markup heuristics handle what the diff cannot: menus, adverts and comments that vary
between pages, and sentences that two articles share by coincidence.

Each page is parsed once and its lines are materialised in shared storage. Only outlines (about 20 bytes per line)
are sorted and paired, using range partitioning so that a host with many pages is split across tasks.
"""

from collections.abc import Iterable
from itertools import compress, takewhile
from operator import eq
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, unique_column_name
from tablewright.llm.markup import ELSEWHERE, IN_ARTICLE, Line, lines_of
from tablewright.llm.texts import text_digest, map_texts, sanitize_text, with_findings
from tablewright.llm.urls import extract_host, extract_path
from tablewright.plans.tasks import Columns, map_batches
from tablewright.plans.workspace import stored, stored_lightly

_OUTLINE = np.dtype(
    [
        ("hash", "<u8"),
        ("length", "<u4"),
        ("zone", "u1"),
        ("container", "<u4"),
        ("is_prose", "?"),
        ("is_eligible", "?"),
    ]
)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _common_prefix_length(left: Iterable[int], right: Iterable[int]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask over ``left`` marking a longest common subsequence, using Hirschberg's linear-space algorithm."""
    # Subproblems quickly shrink to a few values, where lists and sets are much cheaper than NumPy calls.
    left_values = left.tolist()
    in_lcs = np.zeros(len(left), bool)
    stack = [(range(len(left)), right.tolist())]
    while stack:
        indices, right_values = stack.pop()
        right_set = set(right_values)
        indices = [i for i in indices if left_values[i] in right_set]
        if not indices:
            continue
        common_values = {left_values[i] for i in indices}
        right_values = [value for value in right_values if value in common_values]
        for _ in ("from the front", "from the back"):
            prefix_length = _common_prefix_length(
                (left_values[i] for i in indices), right_values
            )
            in_lcs[indices[:prefix_length]] = True
            indices, right_values = (
                indices[prefix_length:][::-1],
                right_values[prefix_length:][::-1],
            )
        if indices and right_values:
            middle = (len(indices) + 1) // 2
            right_array = np.array(right_values, right.dtype)
            first_half = indices[:middle]
            second_half = indices[middle:]
            suffix_lengths = _lcs_prefix_lengths(
                left[second_half][::-1], right_array[::-1]
            )[::-1]
            split = (
                _lcs_prefix_lengths(left[first_half], right_array) + suffix_lengths
            ).argmax()
            stack += [
                (first_half, right_values[:split]),
                (second_half, right_values[split:]),
            ]
    return in_lcs


def _eligible_line_mask(lines: list[Line]) -> list[bool]:
    """Return a mask of the lines that could be main content, based on their markup."""
    zone = max((line.zone for line in lines if not line.is_furniture), default=None)
    if zone is None:
        # A page-wide wrapper can have a class name that looks like boilerplate, e.g. 'content-sidebar-wrap'.
        return [line.is_prose and line.zone == IN_ARTICLE for line in lines]
    return [line.zone == zone and not line.is_furniture for line in lines]


def _trim_boilerplate(outline: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    """Exclude lines before the first and after the last paragraph if content without article markup is mostly prose."""
    prose = eligible & outline["is_prose"] & (outline["zone"] == ELSEWHERE)
    if 2 * outline["length"][prose].sum() <= outline["length"][eligible].sum():
        return eligible
    return (
        eligible
        & np.logical_or.accumulate(prose)
        & np.logical_or.accumulate(prose[::-1])[::-1]
    )


def _verdicts(
    outline: np.ndarray, neighbours: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the template lines shared with ``neighbours`` (nearest first) and the eligible lines to keep."""
    eligible = outline["is_eligible"]
    # A neighbour that shares every eligible line is a duplicate page and gives no information about the template.
    shared_masks = [
        common_subsequence(outline["hash"], neighbour["hash"])
        for neighbour in neighbours
    ]
    shared_masks = [
        mask for mask in shared_masks if mask.any() and (eligible & ~mask).any()
    ]
    if not shared_masks:
        return (
            np.zeros(len(outline), bool),
            _trim_boilerplate(outline, eligible)[eligible],
        )
    unique_lines = outline[eligible & ~shared_masks[0]]
    in_main_container = eligible & (
        outline["container"]
        == unique_lines["container"][unique_lines["length"].argmax()]
    )
    is_article_prose = eligible & outline["is_prose"] & (outline["zone"] != ELSEWHERE)
    is_template = (
        shared_masks[0] & (shared_masks[-1] | ~in_main_container) & ~is_article_prose
    )
    return is_template, ~is_template[eligible]


def _encode_outline(lines: list[Line], eligible: list[bool]) -> bytes:
    records = [
        (
            xxhash.xxh3_64_intdigest(text.encode()),
            len(text),
            zone,
            container,
            is_prose,
            is_eligible,
        )
        for (text, zone, container, is_prose, _), is_eligible in zip(lines, eligible)
    ]
    return np.array(records, _OUTLINE).tobytes()


def _extract_outlines_and_lines(pages: pa.Array) -> list:
    """Return, for each page, the encoded outline of all lines and the text of the eligible lines."""
    outlines, texts = [], []
    for lines in map(lines_of, pages.to_pylist()):
        eligible = _eligible_line_mask(lines)
        outlines.append(_encode_outline(lines, eligible))
        texts.append([line.text for line in compress(lines, eligible)])
    return [outlines, texts]


def _with_adjacent_pages(outlines: DataFrame) -> DataFrame:
    """Pair each ``page`` with the pages ``before`` and ``after`` it in host and path order, across partitions."""
    partitioned = outlines.repartitionByRange("host", "path", "digest")
    page = F.struct("host", "path", "digest", "outline").alias("page")
    partitioned = stored(
        partitioned.select(F.spark_partition_id().alias("range"), page), "outlines"
    )
    # Copy in the boundary pages of adjacent partitions. This global window only sees two pages per partition.
    bounds = partitioned.groupBy("range").agg(
        F.min("page").alias("low"), F.max("page").alias("high")
    )
    window = Window.orderBy("range")
    overlap = bounds.select(
        "range",
        F.array(F.lag("high").over(window), F.lead("low").over(window)).alias("pages"),
    )
    overlap = overlap.select(
        "range",
        F.explode(F.array_compact("pages")).alias("page"),
        F.lit(True).alias("is_lent"),
    )
    window = Window.partitionBy("range").orderBy(
        "page.host", "page.path", "page.digest"
    )
    neighbours = {
        "before": F.lag("page").over(window),
        "after": F.lead("page").over(window),
    }
    paired = partitioned.unionByName(overlap, allowMissingColumns=True).withColumns(
        neighbours
    )
    return paired.filter(F.col("is_lent").isNull()).select("page", *neighbours)


class _PageOutline(NamedTuple):
    """The fields used to diff a page. All fields are None for a missing neighbour."""

    host: str
    path: str
    digest: bytes
    outline: bytes


def _diff_adjacent_pages(batch: pa.RecordBatch) -> Columns:
    """Yield each page's digest, mask of eligible lines to keep (null if all are kept) and shared line count."""

    def unpack_pages(column: pa.StructArray) -> Iterable[_PageOutline]:
        return map(
            _PageOutline,
            *(field.to_numpy(zero_copy_only=False) for field in column.flatten())
        )

    def diff_page(
        page: _PageOutline, before: _PageOutline, after: _PageOutline
    ) -> tuple:
        neighbours = [
            other for other in (before, after) if page.host and other.host == page.host
        ]
        neighbours.sort(key=lambda other: -len(commonprefix([page.path, other.path])))
        outline, *neighbour_outlines = (
            np.frombuffer(p.outline, _OUTLINE) for p in (page, *neighbours)
        )
        is_template, keep_mask = _verdicts(outline, neighbour_outlines)
        return (
            page.digest,
            None if keep_mask.all() else keep_mask,
            np.count_nonzero(is_template),
        )

    yield list(zip(*map(diff_page, *map(unpack_pages, batch.columns))))


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, blocks separated by blank lines, and add ``n_shared_lines``.

    ``n_shared_lines`` is the number of template lines removed. The nearest neighbour is the adjacent page in path order
    with the longer common path prefix; ties go to the earlier page. A line in the same container as the page's unique
    content is removed only if both neighbours share it, and prose in an ``article`` or ``main`` element is always kept.
    Neighbours that are duplicates or share no lines are skipped; if none remain, extraction uses the markup alone.
    Null or empty HTML yields empty text, pages are never truncated, duplicate rows count as one page and get identical
    results, and empty input yields empty output. The other columns are materialised with the lines, so they must be
    Parquet-compatible.
    """
    pages = pages.withColumn(html, sanitize_text(html))
    page_url = sanitize_text(url)
    content = named(html)
    digest = text_digest(F.concat(F.sha2(page_url, 256), content))
    parsed = map_texts(
        pages,
        _extract_outlines_and_lines,
        "outline binary, lines array<string>",
        content,
    )
    digest_col = unique_column_name("digest", pages)
    parsed_col = unique_column_name("page", pages)
    pages = stored_lightly(
        pages.withColumns({digest_col: digest, parsed_col: parsed}).drop(html), "lines"
    )

    outlines = pages.select(
        extract_host(page_url),
        extract_path(page_url),
        digest_col,
        F.col(parsed_col)["outline"],
    )
    paired = _with_adjacent_pages(
        outlines.toDF("host", "path", "digest", "outline").distinct()
    )
    diffs = map_batches(
        paired, _diff_adjacent_pages, "digest binary, kept array<boolean>, shared long"
    )
    diffs = stored(diffs.filter("kept IS NOT NULL OR shared > 0"), "verdicts")

    def build_fields(diff: Column) -> Column:
        lines = F.filter(
            F.col(parsed_col)["lines"],
            lambda _, i: F.coalesce(diff["kept"][i], F.lit(True)),
        )
        n_shared = F.coalesce(diff["shared"], F.lit(0))
        return F.struct(
            F.array_join(lines, "\n\n").alias("text"), n_shared.alias("n_shared_lines")
        )

    return with_findings(pages, F.col(digest_col), diffs, build_fields).drop(
        digest_col, parsed_col
    )
