"""Extract the main text of web pages using the line-block distribution.

After markup is stripped, an article is a run of long lines, while menus and notices are short lines
separated by blank ones. Text density over a sliding window of lines peaks within the article and
drops to zero around it. See Chen, "General web content extraction based on the line-block
distribution function" (2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.columns import text_or_empty
from ordermill.llm.html_lines import Line, PageRegion, strip_markup
from ordermill.llm.tasks import make_arrow_udf


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A line's score is its non-link character count, multiplied by ``emphasis`` inside ``<main>``
    or by ``emphasis`` squared inside ``<article>``. A block of ``window`` lines is dense if its
    score reaches ``surge_chars``, or the page's maximum if that is lower.

    A span containing a dense block is kept if it scores at least ``min_share`` of the best span,
    along with the other lines in the container of its highest-scoring line. Unless that container
    is an ``<article>``, sibling containers that overlap a dense span are also kept regardless of
    ``min_share``, except those that look like boilerplate.
    """

    window: int = 3
    surge_chars: int = 86
    emphasis: int = 5
    min_share: float = 0.5

    def main_text(self, page: str) -> str:
        """Return a page's main content lines in document order, joined by spaces."""
        lines = strip_markup(page, self.window)
        scores = [line.plain_chars * self.emphasis**line.standing for line in lines]
        span_scores = {
            span: sum(scores[span.start : span.stop])
            for span in self._stretches(scores)
        }
        threshold = self.min_share * max(span_scores.values(), default=0)
        selected = set()
        containers = set()
        parents = set()
        for main_span in (
            span for span in span_scores if span_scores[span] >= threshold
        ):
            selected.update(main_span)
            best_line = lines[max(main_span, key=scores.__getitem__)]
            containers.add(best_line.box)
            if best_line.standing < PageRegion.ARTICLE:
                parents.add(best_line.parent)
        siblings = defaultdict(list)
        for line in (candidate for candidate in lines if candidate.parent in parents):
            siblings[line.box].append(line)
        dense_siblings = siblings.keys() & {
            lines[i].box for span in span_scores for i in span
        }
        containers.update(
            c for c in dense_siblings if not self._looks_like_furniture(siblings[c])
        )
        selected.update(
            i for i, line in enumerate(lines) if line.box in containers and scores[i]
        )
        return " ".join(lines[i].text for i in sorted(selected) if lines[i].text)

    def _looks_like_furniture(self, lines: list[Line]) -> bool:
        """Return whether a container looks like boilerplate: mostly links, or too short.

        The minimum length is ``surge_chars`` with a heading, and twice that without one.
        """
        plain_chars = sum(line.plain_chars for line in lines)
        min_chars = self.surge_chars * (
            1 if any(line.is_heading for line in lines) else 2
        )
        return plain_chars < min_chars or 2 * plain_chars < sum(
            len(line.text) for line in lines
        )

    def _stretches(self, scores: list[int]) -> Iterator[range]:
        """Yield the line range of each run of non-zero blocks that contains a dense block."""
        block_scores = [
            sum(scores[i : i + self.window]) for i in range(len(scores) + 1)
        ]
        threshold = min(self.surge_chars, max(block_scores))
        start, is_dense = None, False
        for index, block_score in enumerate(block_scores):
            if not block_score:
                if is_dense:
                    yield range(start, index)
                start, is_dense = None, False
            else:
                start = index if start is None and scores[index] else start
                is_dense |= block_score >= threshold


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Null, empty and boilerplate-only pages produce an empty string, and spans with tied scores are
    all kept. Rows are processed independently without a shuffle, so duplicates are preserved, other
    columns pass through unchanged (including nulls), and empty input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([config.main_text(page.as_py()) for page in batch], pa.string())

    main_text_udf = make_arrow_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", main_text_udf(text_or_empty("html")))
