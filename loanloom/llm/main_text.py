"""Main text extraction (boilerplate removal) for web pages, using a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density: prose is
labelled good, while link lists and notices are labelled bad. Short blocks carry too little signal for this,
so in the second pass they inherit a label from the nearest good or bad blocks on either side.

Candidate blocks are first narrowed down using the markup; see ``page_layout``. If the markup signals an
article, explicitly or through a container shared with the headline, both article boundaries count as good
neighbours. Blocks outside the signalled region are dropped only if it covers the full article. Otherwise
both passes run over the whole page.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from loanloom.llm.batches import text_or_empty, with_arrow_columns
from loanloom.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    Block,
    Container,
    ArticleSignal,
    split_blocks,
)
from loanloom.llm.page_layout import (
    MAX_PROSE_LINK_DENSITY,
    SHORT_BLOCK_LENGTH,
    find_article_candidates,
    find_headline_index,
)

# The most frequent function words of English, German, French and Spanish, one language per paragraph.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its more no
    not of on or our she so that the their there they this to was we were when which who will with would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat im in ist
    mit nach nicht noch oder sich sie sind über um und von war werden wie wird zu zum zur

    à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour que
    qui sa se ses son sont sur un une vous

    al como con de del el en es esta este ha la las lo los más no o para pero por que se sin sobre su sus un
    una y ya
    """.split())

# Lengths are in characters, and densities are fractions of a block's words or characters.
_LONG_BLOCK_LENGTH = 150
_STOP_WORD_DENSITY_LOW = 0.08
_STOP_WORD_DENSITY_HIGH = 0.16
_LINK_DENSITY_LOW = 0.25
_LINK_DENSITY_HIGH = 0.8

# Typical wording of legal notices, cookie banners and advert labels.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|(?:use|uses|accept|verwendet|utilise|utiliza)\b.{0,12}\bcookies"
    r"|subscribe to our|^(?:advertisement|sponsored|anzeige|publicité|publicidad)\b",
    re.IGNORECASE,
)
_MAX_NOTICE_LENGTH = 300
_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader )?(?:comments|kommentare|commentaires|comentarios)[\W\d]*"
    r"|(?:\d+|one) (?:comments?|reply|replies|responses?)(?: (?:on|to) \W.*)?|(?:\d+|one) thoughts? on \W.*"
    r"|(?:add|leave|post|write) a (?:comment|reply)",
    re.IGNORECASE,
)


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    NEARLY_GOOD = "nearly good"
    SHORT = "short"


def extract_main_text(
    pages: DataFrame, html: str = "html", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add ``text`` (the article's blocks in page order, one per line) and its length ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null or
    empty pages, and pages without an article, yield an empty string. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated. Each input row, including duplicates, yields one output
    row. No shuffle is required.
    """
    stop_word_set = frozenset(stop_words)

    def extract_batch(pages_html: pa.Array) -> tuple[list[str], list[int]]:
        texts = [main_text(page, stop_word_set) for page in pages_html.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_arrow_columns(
        pages,
        extract_batch,
        "text string, n_chars long",
        make_valid_utf8(text_or_empty(html)),
    )


def main_text(html: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    blocks = find_article_candidates(split_blocks(html))
    labels = [classify_block(block, stop_words) for block in blocks]
    labels = _reject_inserted_blocks(blocks, _reject_comment_blocks(blocks, labels))
    labelled_blocks = list(zip(blocks, labels))
    signal, covers_full_article = _select_article_signal(labelled_blocks)
    if covers_full_article:
        labelled_blocks = [
            (block, label) for block, label in labelled_blocks if block.mark >= signal
        ]
    elif Label.GOOD not in labels:
        labelled_blocks = _apply_fallback_labels(labelled_blocks)
    return "\n".join(
        block.text for block in _select_blocks_by_context(labelled_blocks, signal)
    )


def classify_block(block: Block, stop_words: Collection[str]) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    length = len(block.text)
    if block.link_density > (
        _LINK_DENSITY_HIGH if block.tag == "p" else MAX_PROSE_LINK_DENSITY
    ):
        return (
            Label.SHORT
            if block.tag == "h1" and block.mark is not ArticleSignal.NONE
            else Label.BAD
        )
    is_article_prose = block.mark is not ArticleSignal.NONE and block.tag in PROSE_TAGS
    if (
        not is_article_prose
        and length < _MAX_NOTICE_LENGTH
        and _NOTICE_PATTERN.search(block.text)
    ):
        return Label.BAD
    if length < SHORT_BLOCK_LENGTH:
        return Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(map(stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= _STOP_WORD_DENSITY_HIGH
        and length >= _LONG_BLOCK_LENGTH
        and block.link_density <= _LINK_DENSITY_LOW
    ):
        return Label.GOOD
    if stop_density >= _STOP_WORD_DENSITY_LOW:
        return Label.NEARLY_GOOD
    # Bare div text without stop words is a keyword list, but a paragraph may be code or in another language.
    return (
        Label.SHORT
        if block.tag != "div" or block.mark is not ArticleSignal.NONE
        else Label.BAD
    )


def _reject_inserted_blocks(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[Label]:
    """Label an undecided div block as bad if it sits between two paragraphs that share another container."""
    labels = list(labels)
    for i, (previous, block, following) in enumerate(
        zip(blocks, blocks[1:], blocks[2:]), 1
    ):
        is_inserted = (
            previous.tag == following.tag == "p"
            and previous.home == following.home != block.home
        )
        if is_inserted and block.tag == "div" and labels[i] is not Label.GOOD:
            labels[i] = Label.BAD
    return labels


def _reject_comment_blocks(blocks: Sequence[Block], labels: list[Label]) -> list[Label]:
    """Label the comment section as bad, from a title such as "3 comments" onwards.

    Reader comments would otherwise pass as article prose. The title must follow the start of the article.
    A byline may use the same wording, so a non-heading title must follow at least two paragraphs and have no
    article signal. Blocks with a stronger signal than the title keep their labels.
    """
    paragraph_count = 0
    for i, (title, label) in enumerate(zip(blocks, labels)):
        is_div_title = (
            title.tag == "div"
            and title.mark is ArticleSignal.NONE
            and paragraph_count > 1
        )
        if (
            is_div_title or title.tag in HEADINGS and paragraph_count
        ) and _COMMENTS_TITLE.fullmatch(title.text):
            remaining = zip(blocks[i:], labels[i:])
            return labels[:i] + [
                old_label if block.mark > title.mark else Label.BAD
                for block, old_label in remaining
            ]
        paragraph_count += label in (Label.GOOD, Label.NEARLY_GOOD) or (
            label is Label.SHORT and title.tag == "p"
        )
    return labels


def _select_article_signal(
    labelled_blocks: Sequence[tuple[Block, Label]],
) -> tuple[ArticleSignal, bool]:
    """Return the strongest signal on the main article and whether it covers the full article.

    Cards and comments can carry signals too. A signal covers the full article if its region has a headline,
    that headline's lead text and at least as much prose as any other container. Without a headline, it needs
    at least half of both the prose and the good text, and no article may start elsewhere.
    """
    candidates = [block for block, label in labelled_blocks if label is not Label.BAD]
    good_blocks = [block for block, label in labelled_blocks if label is Label.GOOD]
    prose = [
        block for block in candidates if len(block.text) >= SHORT_BLOCK_LENGTH
    ] or candidates
    headline_signals = _get_headline_signals(candidates)

    def covers_full_article(signal: ArticleSignal) -> bool:
        if (signal, signal) in headline_signals:
            return _signal_dominates(signal, prose, max)
        has_other_lead = any(lead is not signal for _, lead in headline_signals)
        return (
            not has_other_lead
            and _signal_dominates(signal, prose, sum)
            and _signal_dominates(signal, good_blocks, sum)
        )

    def covers_partial_article(signal: ArticleSignal) -> bool:
        return any(
            headline is signal for headline, _ in headline_signals
        ) or _signal_dominates(signal, candidates, sum)

    signals = {block.mark for block in candidates} - {ArticleSignal.NONE}
    if full_article_signal := max(
        filter(covers_full_article, signals), default=ArticleSignal.NONE
    ):
        return full_article_signal, True
    return (
        max(filter(covers_partial_article, signals), default=ArticleSignal.NONE),
        False,
    )


def _get_headline_signals(
    blocks: Sequence[Block],
) -> set[tuple[ArticleSignal, ArticleSignal]]:
    """Pair each headline's signal with the dominant signal of its lead (about one paragraph of text)."""
    headline_index = find_headline_index(blocks)
    headlines: list[tuple[ArticleSignal, Counter[ArticleSignal]]] = []
    for i, block in enumerate(blocks):
        if i == headline_index or block.tag == "h1":
            headlines.append((block.mark, Counter()))
        elif headlines and block.tag not in HEADINGS:
            lengths = headlines[-1][1]
            lengths[block.mark] += min(
                len(block.text), _LONG_BLOCK_LENGTH - lengths.total()
            )
    return {
        (signal, max(lengths, key=lengths.get))
        for signal, lengths in headlines
        if lengths
    }


def _signal_dominates(
    signal: ArticleSignal,
    blocks: Sequence[Block],
    aggregate: Callable[[list[int]], int],
) -> bool:
    """Return whether ``signal`` covers at least as much text as the ``aggregate`` of the other containers.

    If several articles carry the signal, only the longest counts.
    """
    inside_lengths: Counter[Container | None] = Counter()
    outside_lengths: Counter[Container] = Counter()
    for block in blocks:
        if block.mark is signal:
            inside_lengths[block.article] += len(block.text)
        else:
            outside_lengths[block.home] += len(block.text)
    return max(inside_lengths.values(), default=0) >= aggregate(
        [0, *outside_lengths.values()]
    )


def _select_blocks_by_context(
    labelled_blocks: Sequence[tuple[Block, Label]], signal: ArticleSignal
) -> list[Block]:
    """Select content blocks, resolving undecided ones by the nearest good or bad neighbours (second pass)."""

    def carry_last_decided(acc: tuple, entry: tuple[Block, Label]) -> tuple:
        return entry if entry[1] in (Label.GOOD, Label.BAD) else acc

    def is_content(block: Block, label: Label, *neighbours: tuple) -> bool:
        if signal is ArticleSignal.NONE or block.mark is not signal:
            return _is_content_on_unmarked_page(block, label, *neighbours)
        article_neighbours = (
            (None, Label.GOOD) if entry is boundary else entry for entry in neighbours
        )
        return _is_content_in_article(block, label, *article_neighbours)

    boundary = (None, Label.BAD)
    previous_decided = accumulate(labelled_blocks, carry_last_decided, initial=boundary)
    next_decided = reversed(
        list(
            accumulate(reversed(labelled_blocks), carry_last_decided, initial=boundary)
        )[:-1]
    )
    return [
        block
        for (block, label), *neighbours in zip(
            labelled_blocks, previous_decided, next_decided
        )
        if label is Label.GOOD
        or (label is not Label.BAD and is_content(block, label, *neighbours))
    ]


def _is_content_in_article(
    block: Block, label: Label, previous: tuple, following: tuple
) -> bool:
    """Return whether an undecided block inside the signalled article is content.

    One good neighbour is enough, unless the block is the heading of a link list.
    """
    next_block, next_label = following
    if (
        next_label is Label.BAD
        and block.tag in HEADINGS - {"h1"}
        and next_block.home == block.home
    ):
        return (
            previous[0] is not None
            and previous[1] is Label.GOOD
            and previous[0].home == block.home
        )
    return (
        Label.GOOD in (previous[1], next_label)
        or label is Label.NEARLY_GOOD
        or block.tag in ("h1", "p")
    )


def _is_content_on_unmarked_page(
    block: Block, label: Label, previous: tuple, following: tuple
) -> bool:
    """Return whether an undecided block without the selected article signal is content.

    A block between a good and a bad neighbour is content if it belongs with the good one, judging by
    container and tag, or is its heading.
    """
    good_blocks = [
        neighbour
        for neighbour, neighbour_label in (previous, following)
        if neighbour_label is Label.GOOD
    ]
    is_prose = block.tag in PROSE_TAGS
    if any(
        neighbour.home == block.home and (is_prose or neighbour.tag == block.tag)
        for neighbour in good_blocks
    ):
        return True
    if len(good_blocks) == 2 or block.tag in HEADINGS:
        return following[1] is Label.GOOD
    return label is Label.NEARLY_GOOD and any(
        neighbour.tag == block.tag for neighbour in good_blocks
    )


def _apply_fallback_labels(
    labelled_blocks: Sequence[tuple[Block, Label]],
) -> list[tuple[Block, Label]]:
    """Label undecided prose as good in the container with the most of it. Used when no block is good."""

    def may_be_prose(block: Block, label: Label) -> bool:
        return label is Label.NEARLY_GOOD or (
            label is Label.SHORT and block.tag in PROSE_TAGS
        )

    prose_lengths: Counter[Container] = Counter()
    for block, label in labelled_blocks:
        prose_lengths[block.home] += len(block.text) * may_be_prose(block, label)
    main_container = max(prose_lengths, key=prose_lengths.get, default=None)
    return [
        (
            block,
            (
                Label.GOOD
                if block.home == main_container and may_be_prose(block, label)
                else label
            ),
        )
        for block, label in labelled_blocks
    ]
