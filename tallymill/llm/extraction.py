"""Main text extraction from web pages using two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density. The second pass
resolves the undecided blocks, mostly short ones, using the labels of their nearest classified neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.llm.html_blocks import ARTICLE, MAIN, Block, parse_blocks
from tallymill.llm.words import apply_text_udf

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more not of on or our she so than that the their there they this to was we were when which who will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht oder
    sich sie sind über und von war wie wir wird zu zum zur
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une vous
    al como con del el las lo los más no o para pero por su sus una y""".split()
)
SENTENCE_ENDS = tuple('.!?:"”»)。！？')
# Matches comment section headings in the same languages, with an optional comment count.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?['’]? |leave a )?(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)[ (\d):]*",
    re.IGNORECASE,
)
# Boilerplate markers that can enclose the main text, because sites leave them unclosed or use them for page wrappers.
LAYOUT_KEYWORDS = frozenset("form header menu nav sidebar".split())

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
OPEN = "open"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and a block exactly at a threshold gets the better label."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.4
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and add ``n_chars``, its length in code points.

    Null, empty and textless pages yield an empty string. Pages are never truncated, and malformed markup is
    tolerated. Rows are processed independently without a shuffle, so duplicates are preserved and empty input yields
    empty output. Existing ``text`` and ``n_chars`` columns are overwritten; all other columns pass through
    unchanged, including nulls.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extracted_df = pages_df.withColumn(
        "text", apply_text_udf(extract_batch, col("html"), "string")
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's ``GOOD`` blocks in document order, separated by blank lines.

    Elements marked up as menus, ads or comments are removed first, since their text can be indistinguishable from
    article content.
    """
    blocks = _strip_comment_section(_remove_boilerplate(parse_blocks(html), rules))
    labels = [classify_block(block, rules) for block in blocks]
    scope_mask = _article_scope_mask(blocks, labels)
    blocks, labels = list(compress(blocks, scope_mask)), list(
        compress(labels, scope_mask)
    )
    return "\n\n".join(
        block.text
        for block, label in zip(blocks, reclassify_with_context(blocks, labels))
        if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules) -> str:
    """Return the first-pass label: ``GOOD`` for long prose, ``BAD`` for links or long keyword lists, else undecided."""
    in_article = block.setting.in_article
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return OPEN
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density < rules.low_stop_density:
        return (
            LIKELY
            if in_article
            else OPEN if block.text.endswith(SENTENCE_ENDS) else BAD
        )
    is_long_enough = in_article or len(block.text) >= rules.long_length
    return (
        GOOD if is_long_enough and stop_density >= rules.high_stop_density else LIKELY
    )


def reclassify_with_context(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[str]:
    """Run the second pass, labelling each undecided block from the nearest classified block on either side.

    If the two neighbours disagree, the block is ``GOOD`` when it is likely prose itself, shares the good neighbour's
    container, or is its heading. A missing neighbour counts as ``GOOD`` inside an article and ``BAD`` elsewhere.
    """
    if GOOD not in labels:
        labels = [GOOD if label == LIKELY else label for label in labels]
    classified_indices = [
        index if label in (GOOD, BAD) else None for index, label in enumerate(labels)
    ]

    def forward_fill(indices: Sequence[int | None]) -> list[int | None]:
        return list(
            accumulate(
                indices, lambda previous, index: previous if index is None else index
            )
        )

    def resolve_label(
        block: Block, label: str, prev_index: int | None, next_index: int | None
    ) -> str:
        context = block.setting
        prev_is_good, next_is_good = (
            context.in_article if index is None else labels[index] == GOOD
            for index in (prev_index, next_index)
        )
        if context.in_article and (label == LIKELY or context.heading == "h1"):
            return GOOD
        if prev_is_good == next_is_good or context.heading:
            return GOOD if next_is_good else BAD
        if context.in_article or label == LIKELY:
            return GOOD
        return (
            GOOD
            if blocks[prev_index if prev_is_good else next_index].setting.container
            == context.container
            else BAD
        )

    entries = zip(
        blocks,
        labels,
        forward_fill(classified_indices),
        reversed(forward_fill(classified_indices[::-1])),
    )
    return [
        label if label in (GOOD, BAD) else resolve_label(block, label, *neighbours)
        for block, label, *neighbours in entries
    ]


def _remove_boilerplate(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Remove blocks inside boilerplate elements.

    If no prose would remain, treat a layout element containing the text after the headline as a wrapper and keep it.
    """
    content_blocks = [block for block in blocks if not block.setting.furniture]
    if any(
        classify_block(block, rules) in (GOOD, LIKELY)
        for block in content_blocks
        if not block.setting.heading
    ):
        return content_blocks
    headline = None
    for block in blocks:
        context = block.setting
        in_wrapper = context.furniture in LAYOUT_KEYWORDS and (
            context.in_article or context.furniture == "form"
        )
        if context.heading == "h1":
            headline = block
        elif headline and in_wrapper and classify_block(block, rules) == GOOD:
            keep_mask = (
                not other.setting.furniture or other.setting.piece == context.piece
                for other in blocks
            )
            return [
                other
                for other, keep in zip(blocks, keep_mask)
                if keep or other is headline
            ]
    return content_blocks


def _strip_comment_section(blocks: list[Block]) -> list[Block]:
    """Remove a trailing comment section that is identified only by its heading.

    The heading must start a container and not be followed by a non-comment heading of the same or a higher level.
    """
    end, highest_later_heading = len(blocks), "h7"
    for index in range(len(blocks) - 1, 0, -1):
        text, _, context = blocks[index]
        if context.heading and not COMMENTS_HEADING.fullmatch(text):
            highest_later_heading = min(highest_later_heading, context.heading)
        elif (
            "h1" < context.heading < highest_later_heading
            and context.container > blocks[index - 1].setting.container
        ):
            end = index
    return blocks[:end]


def _article_scope_mask(blocks: Sequence[Block], labels: Sequence[str]) -> list[bool]:
    """Return a mask of the blocks in the narrowest scope where a single element contains most of the prose.

    If no scope qualifies, all blocks are selected. Each element is compared individually with the prose outside it,
    so many teasers cannot collectively outweigh the article. If an article does not start with a heading, an ``h1``
    immediately before it is included.
    """
    lengths = [
        0 if label == BAD else len(block.text) for block, label in zip(blocks, labels)
    ]
    prose_lengths = [
        length if label in (GOOD, LIKELY) else 0
        for length, label in zip(lengths, labels)
    ]
    total_prose = sum(prose_lengths)
    for scope in (ARTICLE, MAIN):
        in_scope = [block.setting.scope >= scope for block in blocks]
        length_by_element, prose_by_element = Counter(), Counter()
        for block, length, prose_length in compress(
            zip(blocks, lengths, prose_lengths), in_scope
        ):
            element = (
                block.setting.article if scope == ARTICLE else block.setting.region
            )
            length_by_element[element] += length
            prose_by_element[element] += prose_length
        if any(
            length > total_prose - prose_by_element[element]
            for element, length in length_by_element.items()
        ):
            start = in_scope.index(True)
            if start and not blocks[start].setting.heading:
                in_scope[start - 1] = blocks[start - 1].setting.heading == "h1"
            return in_scope
    return [True] * len(blocks)
