"""Main text extraction using the line-block distribution algorithm of Chen Xin (2010).

After a page is converted to lines, text density over a sliding window rises sharply where the article begins
and drops to zero where it ends. Menus, link lists and fine print stay below the density threshold.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelsift.llm.html.lines import UNMARKED, Line, extract_lines
from reelsift.schema import require_positive


class TextDensitySettings(NamedTuple):
    """Thresholds for text density, measured in characters per sliding window of ``window`` lines.

    A region is dense if it reaches ``surge`` characters, or the page's peak density if that is lower.
    The article spans the first to the last dense region that reaches ``peak_share`` of the peak.
    """

    window: int = 3
    surge: int = 86
    peak_share: float = 0.25


def extract_main_text(
    html: Column | str, settings: TextDensitySettings = TextDensitySettings()
) -> Column:
    """Extract the main text of each full HTML page, as blocks in document order joined by two newlines.

    The result is never null: null, empty and boilerplate-only pages produce an empty string. Malformed markup
    is parsed leniently, in time linear in the page length. Rows are processed independently, so duplicate rows,
    extra columns and empty DataFrames need no special handling.
    """
    require_positive(window=settings.window, surge=settings.surge)

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_main_text(page.as_py() or "", settings) for page in pages],
            pa.string(),
        )

    return arrow_udf(extract, "string")(html)


def extract_page_main_text(
    html: str, settings: TextDensitySettings = TextDensitySettings()
) -> str:
    lines = list(_iter_weighted_lines(extract_lines(html), settings.window))
    regions = find_dense_regions([weight for _, weight in lines], settings)
    return "\n\n".join(text for region in regions for text, _ in lines[region] if text)


def find_dense_regions(
    weights: list[int], settings: TextDensitySettings
) -> list[slice]:
    """Return the line range of each dense region in the article."""
    candidates = list(_iter_candidate_regions(weights, settings.window))
    if not candidates:
        return []
    peak = max(density for _, density in candidates)
    dense_regions = [
        (region, density)
        for region, density in candidates
        if density >= min(settings.surge, peak)
    ]
    core_indices = [
        i
        for i, (_, density) in enumerate(dense_regions)
        if density >= min(settings.peak_share, 1) * peak
    ]
    return [
        region for region, _ in dense_regions[core_indices[0] : core_indices[-1] + 1]
    ]


def _iter_candidate_regions(
    weights: list[int], window: int
) -> Iterator[tuple[slice, int]]:
    """Yield the line range and peak density of each run of non-empty windows."""
    prefix_sums = list(accumulate([*weights, *[0] * window], initial=0))
    densities = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    for has_text, run in groupby(range(len(densities)), lambda i: densities[i] > 0):
        if has_text:
            # Start at the run's first line with nonzero weight to include a leading title and byline.
            line_indices = [i for i in run if weights[i]]
            yield slice(line_indices[0], line_indices[-1] + 1), max(
                densities[i] for i in line_indices
            )


def _iter_weighted_lines(lines: list[Line], window: int) -> Iterator[tuple[str, int]]:
    """Yield the text and weight of every line, including blank lines.

    If the page has a content landmark, lines outside it are blanked. Lines inside it are weighted by their full
    length with no blank lines inserted, so figures and link lists do not split the article.
    """
    landmark = max((line.landmark for line in lines if line.weight), default=UNMARKED)
    for line in lines:
        if landmark == UNMARKED:
            yield from [("", 0)] * min(line.blank_lines_before, window)
            yield line.text, line.weight
        else:
            yield (line.text, len(line.text)) if line.landmark >= landmark else ("", 0)
