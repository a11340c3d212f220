"""Extract the main text of web pages using line-block distribution.

Markup is stripped, leaving one line per block of text and blank lines where the layout changes. Text lengths
are summed over a sliding window of lines. The sum peaks within an article and drops to zero at its boundaries;
the lines in between are kept. Pages are processed independently, so no shuffle is needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.batches import map_texts
from tiffin.llm.page_lines import Line, strip_markup

WINDOW_LINES = 3
MIN_PEAK_RATIO = 0.5
# A title with less body text than this may be just the site's name and tagline.
_MIN_TITLED_LENGTH = 120


class _TextRegion(NamedTuple):
    lines: list[Line]
    peak: int


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge_share: float = MIN_PEAK_RATIO
) -> DataFrame:
    """Add ``text``, the main text of column ``html``, with its blocks joined by single spaces.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages yield an
    empty string. Unclosed and stray tags are tolerated. Regions with equal peaks are all kept. Each row is
    processed independently, regardless of duplicates or other columns. Pages are never truncated, an existing
    ``text`` column is replaced, and an empty input gives an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_main_text(html, window, surge_share)
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def find_main_text(
    html: str, window: int = WINDOW_LINES, surge_share: float = MIN_PEAK_RATIO
) -> str:
    """Return the text of regions whose length over ``window`` lines reaches ``surge_share`` of the highest peak.

    Regions with a title take precedence, because comments can be longer than the article. Other regions are also
    kept if they continue a selected one in the same element, such as after an advert or a list of links.
    """
    regions = _split_into_regions(strip_markup(html), window)
    titled_regions = [region for region in regions if _has_title_and_body(region.lines)]
    min_peak = surge_share * max(
        (region.peak for region in titled_regions or regions), default=0
    )
    containers = {
        line.box
        for region in titled_regions or regions
        if region.peak >= min_peak
        for line in region.lines
        if line.length
    }
    return " ".join(
        line.text
        for region in regions
        for line in region.lines
        if line.box in containers
    )


def _split_into_regions(lines: list[Line], window: int) -> list[_TextRegion]:
    window_sums = np.convolve(
        [0, *(line.length for line in lines), 0], np.ones(window, np.int64)
    )
    boundaries = np.flatnonzero(np.diff(window_sums > 0)).tolist()
    # The sums stay positive until the window has moved past a region's last line, so trim the end.
    return [
        _TextRegion(
            lines[start : end - window + 1], int(window_sums[start : end + 1].max())
        )
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def _has_title_and_body(lines: list[Line]) -> bool:
    body_length = sum(line.length for line in lines if not line.is_title)
    return body_length >= _MIN_TITLED_LENGTH and any(line.is_title for line in lines)
