"""Main text extraction from web pages, using the line-block distribution algorithm.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries and in
place of boilerplate. Text lengths are summed over a sliding window of lines. The article starts at
the first dense region, where that sum reaches a threshold, and ends where the sum drops to zero
after the last one.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rxfield.llm.batches import Batches, slice_batches, to_numpy
from rxfield.llm.html_lines import Line, extract_lines

# About one sentence, which is more than labels, dates and short notices contribute to a window.
_PROSE_CHARS = 80
# Per-character weight for a likely teaser, or a likely side note outside the marked article.
_SIDE_WEIGHT = 0.25


def extract_main_text(
    pages: DataFrame,
    keys: Sequence[str] = ("page_id", "url"),
    window: int = 3,
    surge: float = 0.5,
    prose_chars: int = _PROSE_CHARS,
) -> DataFrame:
    """Return each page's ``keys`` and the main ``text`` of its full ``html``; no shuffle.

    Null, empty and boilerplate-only pages produce an empty text. Malformed HTML is parsed on a
    best-effort basis. Null and duplicate keys are passed through.
    """
    if min(window, prose_chars) < 1 or not 0 < surge <= 1:
        raise ValueError(
            "window and prose_chars must be positive, and surge above 0 and at most 1"
        )

    def extract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sources = to_numpy(batch["text"])
            texts = [
                extract_page_text(page or "", window, surge, prose_chars)
                for page in sources
            ]
            yield pa.record_batch(
                {"page": batch["page"], "text": pa.array(texts, pa.string())}
            )

    html_df = pages.select(
        struct(*keys).alias("page"), col("html").cast("string").alias("text")
    )
    return html_df.mapInArrow(extract_partition, html_df.schema).select(
        "page.*", "text"
    )


def extract_page_text(
    page: str, window: int = 3, surge: float = 0.5, prose_chars: int = _PROSE_CHARS
) -> str:
    """Return the text blocks of one page's article, in page order and joined by single spaces.

    Keeps all non-boilerplate text from the first dense region through the last. The headline
    always counts as dense.
    """
    lines = extract_lines(page, gap=window)
    weighted_lines = zip(lines, _hinted_weights(lines, window))
    weights = [
        max(weight, prose_chars * line.is_headline) for line, weight in weighted_lines
    ]
    regions = find_dense_regions(weights, window, surge, prose_chars)
    dense_indices = [
        i for start, stop in regions for i in range(start, stop) if weights[i]
    ]
    article = lines[dense_indices[0] : dense_indices[-1] + 1] if dense_indices else []
    return " ".join(line.text for line in article if line.text)


def find_dense_regions(
    lengths: Sequence[float], window: int, surge: float, prose_chars: int = _PROSE_CHARS
) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each region where a window sum reaches the threshold.

    The threshold is ``prose_chars`` or, if lower, ``surge`` times the maximum window sum, which
    accommodates sparse pages. A region starts at its first non-empty window, so that headings are
    included, and ends at the next empty window.
    """
    sums = _window_sums(lengths, window)
    threshold = min(prose_chars, surge * max(sums, default=0))
    for has_text, run in groupby(range(len(sums)), key=lambda i: sums[i] > 0):
        indices = list(run)
        if has_text and any(sums[i] >= threshold for i in indices):
            yield indices[0], indices[-1] + 1


def _hinted_weights(lines: Sequence[Line], window: int) -> list[float]:
    """Return line weights, using the boundary of an ``article`` or ``main`` element as a hint.

    One side of the boundary is down-weighted if it lacks the headline and has both less text and a
    lower maximum window sum than the other. It can still reach the density threshold.
    """
    weights = [line.weight for line in lines]
    inside = [line.weight * line.is_marked for line in lines]
    outside = [line.weight * (not line.is_marked) for line in lines]
    smaller, larger = sorted((inside, outside), key=sum)
    if not any(smaller) or any(
        weight and line.is_headline for weight, line in zip(smaller, lines)
    ):
        return weights
    if max(_window_sums(smaller, window)) >= max(_window_sums(larger, window)):
        return weights
    return [main + _SIDE_WEIGHT * side for main, side in zip(larger, smaller)]


def _window_sums(lengths: Sequence[float], window: int) -> list[float]:
    cumulative = [0] * window + list(accumulate(lengths))
    return [
        end_sum - start_sum
        for end_sum, start_sum in zip(cumulative[window:], cumulative)
    ]
