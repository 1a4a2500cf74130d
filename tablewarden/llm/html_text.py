"""Extract the main text of web pages using line-block text density.

After markup is stripped, most lines of a page are empty. Density is the sum of text lengths over a sliding window of
lines, and a block is a run of lines with nonzero density. The article consists of the highest-scoring block and any
other block with a comparable peak density. Tags and element names only weight the scores, so an article is found
regardless of its wrapper's name, even next to a teaser that is marked up as an article.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column

from tablewarden.llm.html_lines import Line, TextRegion, columns_of
from tablewarden.llm.tasks import map_texts

# This many consecutive links count as a menu, even inside an article, unless their labels are as long as titles.
_MENU_LINKS, _MENU_LABEL_CHARS = 3, 25


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extract article text by thresholding text density over a sliding window of ``window`` lines.

    A block is kept if its peak density reaches both ``surge_chars`` and ``surge_share`` of the article's peak. The
    article's own peak always qualifies, so short articles are found too.

    When locating the article, a block's score is multiplied by ``headline_weight`` if it has an ``h1``, by
    ``marked_weight`` inside ``article`` or ``main``, and by ``outside_weight`` in boilerplate. Once the article is
    located, ``outside_weight`` also applies to everything outside its element.
    """

    window: int = 3
    surge_chars: int = 80
    surge_share: float = 0.5
    headline_weight: float = 5
    marked_weight: float = 2
    outside_weight: float = 0.05

    def main_text(self, page: Column) -> Column:
        """Extract the article from each full page, dropping menus, adverts, forms, comments and other boilerplate.

        Character references are decoded, whitespace is collapsed, and blocks are joined in page order with a single
        space. Null pages and pages without text return an empty string; malformed markup is parsed on a best-effort
        basis. Ties between blocks go to the first. Each row is processed independently, without a shuffle.
        """
        return map_texts(self.extract_all, page, "string")

    def extract_all(self, pages: pa.Array) -> pa.Array:
        return pa.array(
            [self.extract(page or "") for page in pages.to_pylist()], pa.string()
        )

    def extract(self, page: str) -> str:
        regions = {
            region: _blank_link_dense_lines(region)
            for region in columns_of(page, self.window)
        }
        if not (best := self._heaviest(regions)):
            return ""
        main, body = best
        box = max(body, key=lambda line: len(line.text)).box
        if main.tag != "article":
            regions[main] = self._closed_up(regions[main], box)
        peak = min(
            max(chars for _, chars in self._runs(_get_line_lengths(lines)))
            for lines in (body, regions[main])
        )
        threshold, selected = max(self.surge_chars, self.surge_share * peak), []
        for region, lines in regions.items():
            cutoff = (
                min(threshold, peak)
                if region is main
                else threshold / self.outside_weight ** (1 + region.is_furniture)
            )
            selected += [
                line
                for block in self.stretches(_get_line_lengths(lines), cutoff)
                for line in lines[block]
                if line.text
            ]
        return " ".join(
            line.text
            for line in sorted(
                [*selected, *self._missing_headline(regions, selected, box)]
            )
        )

    def stretches(
        self, lengths: Sequence[float], threshold: float | None = None
    ) -> list[slice]:
        """Return a slice for each block whose peak density reaches ``threshold`` (default: ``surge_chars``)."""
        return [
            block
            for block, peak in self._runs(lengths)
            if peak >= (threshold or self.surge_chars)
        ]

    def _runs(self, lengths: Sequence[float]) -> Iterator[tuple[slice, float]]:
        """Yield each run of lines with nonzero density, along with its peak density."""
        prefix_sums = list(accumulate([*lengths, *[0] * self.window], initial=0))
        densities = [
            prefix_sums[i + self.window] - prefix_sums[i] for i in range(len(lengths))
        ]
        for has_text, run in groupby(range(len(densities)), lambda i: densities[i] > 0):
            if has_text:
                first, *rest = run
                block = slice(first, first + len(rest) + 1)
                yield block, max(densities[block])

    def _heaviest(
        self, regions: Mapping[TextRegion, list[Line]]
    ) -> tuple[TextRegion, list[Line]] | None:
        """Return the region and lines of the highest-scoring block, or None if there is no candidate.

        If the page has non-boilerplate ``article`` elements and all are empty, boilerplate is not used as a fallback.
        """
        articles = [
            lines
            for region, lines in regions.items()
            if region.tag == "article" and not region.is_furniture
        ]
        articles_empty = bool(articles) and not any(
            line.text for lines in articles for line in lines
        )
        candidates = [
            (rank, region, lines[block])
            for region, lines in regions.items()
            for block, _ in self._runs(_get_line_lengths(lines))
            if not (articles_empty and region.is_furniture)
            and (rank := self._rank(region, lines[block]))
        ]
        return (
            max(candidates, key=lambda candidate: candidate[0])[1:]
            if candidates
            else None
        )

    def _rank(
        self, region: TextRegion, lines: Sequence[Line]
    ) -> tuple[bool, float] | None:
        """Return whether a block qualifies as an article and its score, or None for short boilerplate."""
        lengths = list(filter(None, _get_line_lengths(lines)))
        has_content_tag = region.tag in ("article", "main")
        score = (
            (sum(lengths) + self.surge_chars / 2) * self.marked_weight
            if has_content_tag
            else sum(lengths)
        )
        score *= self.headline_weight if any(line.tag == "h1" for line in lines) else 1
        if not region.is_furniture:
            return score >= self.surge_chars, score
        is_long_enough = sum(lengths) >= self.surge_chars * (
            2 if len(lengths) > 1 or has_content_tag else 5
        )
        return (True, score * self.outside_weight) if is_long_enough else None

    def _closed_up(self, lines: list[Line], box: int) -> list[Line]:
        """Remove empty lines between the paragraphs of container ``box`` and insert a gap after it.

        This stops images and similar elements from splitting the article, and ends the block with its container.
        """
        box_indices = [i for i, line in enumerate(lines) if line.box == box]
        paragraph_indices = [i for i in box_indices if lines[i].tag]
        if len(paragraph_indices) < 2:
            return lines
        first = paragraph_indices[0]
        last = paragraph_indices[-1]
        end = box_indices[-1] + 1
        text_lines = [line for line in lines[first:last] if line.text]
        return [
            *lines[:first],
            *text_lines,
            *lines[last:end],
            *[Line()] * self.window,
            *lines[end:],
        ]

    def _missing_headline(
        self, regions: Mapping[TextRegion, list[Line]], selected: list[Line], box: int
    ) -> list[Line]:
        """Recover an ``h1`` from the lines just before the article if the selected text has no headline.

        A standalone headline is too short to reach the density threshold.
        """
        start = min(selected)
        preceding = sorted(
            line
            for region, lines in regions.items()
            for line in lines
            if line.text
            and line < start
            and (not region.is_furniture or 0 < line.box == box)
        )
        headlines = [line for line in preceding[-self.window :] if line.tag == "h1"]
        return (
            []
            if start.tag.startswith("h") or any(line.tag == "h1" for line in selected)
            else headlines[-1:]
        )


def _get_line_lengths(lines: Sequence[Line]) -> list[int]:
    return [len(line.text) for line in lines]


def _blank_link_dense_lines(region: TextRegion) -> list[Line]:
    """Return a region's lines with link-dense lines blanked. Inside an ``article``, only menus are blanked."""
    lines = []
    for is_link_dense, run in groupby(region.lines, lambda line: line.links > 0):
        run = list(run)
        n_links = sum(line.links for line in run)
        is_menu = region.tag != "article" or (
            n_links >= _MENU_LINKS
            and sum(_get_line_lengths(run)) < _MENU_LABEL_CHARS * n_links
        )
        lines += [Line()] * len(run) if is_link_dense and is_menu else run
    return lines
